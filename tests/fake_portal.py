"""An in-memory fake portal that serves the client's requests. Its data and token are synthetic."""

import csv
import io
import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qs, urlsplit

from portal_lake.sources.portal import PortalClient, Response

TOKEN = "made-up-token"


@dataclass
class FakePortal:
    """Fake transport. ``max_rows`` caps the page size, and requests for ``broken_offset`` always return ``broken``."""

    max_rows: int | None = None
    broken_offset: int | None = None
    broken: Response = Response(500)
    descriptors: dict[str, str] = field(default_factory=dict)
    records: dict[str, list[dict]] = field(default_factory=dict)

    def publish(self, raw_json: str, records: list[dict]) -> "FakePortal":
        dataset_id = json.loads(raw_json)["id"]
        self.descriptors[dataset_id], self.records[dataset_id] = raw_json, records
        return self

    @property
    def client(self) -> PortalClient:
        return PortalClient(app_token=TOKEN, first_wait=0, transport=self)

    def __call__(
        self, url: str, headers: Mapping[str, str], timeout: float
    ) -> Response:
        parsed_url = urlsplit(url)
        dataset_id, _, content_type = parsed_url.path.rpartition("/")[2].rpartition(".")
        if TOKEN not in headers.values():
            return Response(403)
        if dataset_id not in self.descriptors:
            return Response(404)
        if not parsed_url.query:
            return Response(200, self.descriptors[dataset_id].encode())
        offset, limit = (
            int(parse_qs(parsed_url.query)[name][0]) for name in ("$offset", "$limit")
        )
        if offset == self.broken_offset:
            return self.broken
        page = self.records[dataset_id][offset:][:limit][: self.max_rows]
        return Response(
            200,
            (
                json.dumps(page)
                if content_type == "json"
                else self._csv(dataset_id, page)
            ).encode(),
        )

    def _csv(self, dataset_id: str, page: list[dict]) -> str:
        column_names = [
            column["fieldName"]
            for column in json.loads(self.descriptors[dataset_id])["columns"]
        ]
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, column_names)
        writer.writeheader()
        writer.writerows(page)
        return buffer.getvalue()

"""HTTP client for fetching dataset descriptors and pages of rows from an open-data portal."""

import csv
import gzip
import io
import json
import time
import urllib.error
import urllib.request
import zlib
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from email.message import Message
from http import HTTPStatus
from http.client import HTTPException, HTTPSConnection
from itertools import count
from urllib.parse import quote, urlencode, urlsplit

# The portal API's two endpoints, access token header and built-in row ID field.
_DESCRIPTOR_URL = "https://{portal}/api/views/{dataset_id}.json"
_PAGE_URL = "https://{portal}/resource/{dataset_id}.{content_type}"
_TOKEN_HEADER = "X-App-Token"
_ROW_ID = ":id"

_RETRYABLE_STATUSES = (None, 408, 429, 500, 502, 503, 504)
_MAX_WAIT_SECONDS = 300
_TRANSFER_ERRORS = (OSError, HTTPException, EOFError, zlib.error)


@dataclass(frozen=True)
class Response:
    """An HTTP response. ``status`` is ``None`` if none was received; ``retry_after`` is the Retry-After in seconds."""

    status: int | None
    body: bytes = b""
    retry_after: float = 0


@dataclass(frozen=True)
class Page:
    """A page of rows. ``row_count`` and the content are ``None`` if the request failed or the response is invalid."""

    http_status: int | None
    row_count: int | None = None
    json_body: str | None = None
    csv_rows: list[list[str]] | None = None


Transport = Callable[[str, Mapping[str, str], float], Response]


def https_get(url: str, headers: Mapping[str, str], timeout: float) -> Response:
    """Send a GET request on a new connection, using any configured proxy. ``headers`` are not forwarded on redirect."""
    request = urllib.request.Request(url, headers={"Accept-Encoding": "gzip"})
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as http_response:
            return _build_response(
                http_response.status, http_response.headers, http_response.read()
            )
    except urllib.error.HTTPError as error:
        return _build_response(error.code, error.headers, b"")
    except _TRANSFER_ERRORS:
        return Response(None)


class PersistentConnection:
    """The default transport. Each task gets its own copy, which reuses one connection for requests to a portal."""

    def __init__(self):
        self._host: str | None = None
        self._connection: HTTPSConnection | None = None

    def __reduce__(self):
        return type(self), ()

    def __del__(self):
        self.close()

    def __call__(
        self, url: str, headers: Mapping[str, str], timeout: float
    ) -> Response:
        if "https" in urllib.request.getproxies():
            return https_get(url, headers, timeout)
        was_connected = self._host == urlsplit(url).netloc
        response = self._send(url, headers, timeout)
        if response.status is None and was_connected:
            # Retry once, since the portal may have closed an idle connection.
            response = self._send(url, headers, timeout)
        return (
            https_get(url, headers, timeout)
            if response.status in range(300, 400)
            else response
        )

    def close(self) -> None:
        if self._connection is not None:
            self._connection.close()
        self._host = self._connection = None

    def _send(self, url: str, headers: Mapping[str, str], timeout: float) -> Response:
        host = urlsplit(url).netloc
        try:
            if host != self._host:
                self.close()
                self._host, self._connection = host, HTTPSConnection(
                    host, timeout=timeout
                )
            request_headers = {
                "Accept-Encoding": "gzip",
                "User-Agent": "portal-lake",
                **headers,
            }
            self._connection.request(
                "GET", url.removeprefix(f"https://{host}"), headers=request_headers
            )
            http_response = self._connection.getresponse()
            return _build_response(
                http_response.status, http_response.headers, http_response.read()
            )
        except _TRANSFER_ERRORS:
            self.close()
            return Response(None)


@dataclass(frozen=True)
class PortalClient:
    """Client for the portal API.

    Timeouts, throttling, server errors and invalid page responses are retried with exponential backoff,
    capped at five minutes per wait.
    """

    app_token: str | None = field(default=None, repr=False)
    timeout: float = 60
    attempts: int = 5
    first_wait: float = 1
    transport: Transport = field(default_factory=PersistentConnection)

    def descriptor(self, portal: str, dataset_id: str) -> str | None:
        """Return the raw descriptor text, or ``None`` if the request failed."""
        for response in self._attempts(
            _format_url(_DESCRIPTOR_URL, portal=portal, dataset_id=dataset_id)
        ):
            if response.status == HTTPStatus.OK:
                return response.body.decode(errors="replace")
        return None

    def page(
        self,
        portal: str,
        dataset_id: str,
        content_type: str,
        offset: int,
        limit: int,
        field_names: Collection[str] = (),
        has_rows: bool = False,
    ) -> Page:
        """Fetch up to ``limit`` rows starting at ``offset``, ordered by row ID so that pages do not overlap.

        An unhealthy portal may return status 200 with an arbitrary body. A CSV page must therefore have a header,
        containing one of ``field_names`` if any are given, and a page must not be empty when ``has_rows`` is set.
        """
        url = _format_url(
            _PAGE_URL, portal=portal, dataset_id=dataset_id, content_type=content_type
        )
        for response in self._attempts(
            f"{url}?{urlencode({'$limit': limit, '$offset': offset, '$order': _ROW_ID})}"
        ):
            if response.status == HTTPStatus.OK:
                with suppress(ValueError, csv.Error):
                    text = response.body.decode("utf-8-sig")
                    page = (
                        _parse_json_page(text)
                        if content_type == "json"
                        else _parse_csv_page(text, field_names)
                    )
                    if page.row_count or not has_rows:
                        return page
        return Page(response.status)

    def _attempts(self, url: str) -> Iterator[Response]:
        """Yield one response per attempt until the attempts are exhausted or the portal returns a non-retryable error."""
        headers = {_TOKEN_HEADER: self.app_token} if self.app_token else {}
        for attempt in count(1):
            response = self.transport(url, headers, self.timeout)
            yield response
            if attempt >= self.attempts or response.status not in (
                HTTPStatus.OK,
                *_RETRYABLE_STATUSES,
            ):
                return
            time.sleep(
                min(
                    max(response.retry_after, self.first_wait * 2 ** (attempt - 1)),
                    _MAX_WAIT_SECONDS,
                )
            )


def _build_response(status: int, headers: Message, body: bytes) -> Response:
    retry_after = headers.get("Retry-After", "")
    content = (
        gzip.decompress(body) if headers.get("Content-Encoding") == "gzip" else body
    )
    return Response(status, content, int(retry_after) if retry_after.isdecimal() else 0)


def _format_url(template: str, **parts: str) -> str:
    return template.format(
        **{name: quote(part, safe=":") for name, part in parts.items()}
    )


def _parse_json_page(text: str) -> Page:
    records = json.loads(text)
    if not isinstance(records, list):
        raise ValueError("a page is an array of records")
    return Page(HTTPStatus.OK.value, len(records), json_body=text)


def _parse_csv_page(text: str, field_names: Collection[str]) -> Page:
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    rows = list(csv.reader(io.StringIO(text, newline=""), strict=True))
    # A blank line counts as a row only in a single-column CSV, where it represents an empty value.
    has_one_column = bool(rows) and len(rows[0]) == 1
    rows = [row or [""] for row in rows if row or has_one_column]
    is_markup = text.lstrip().startswith(("<", "{", "["))
    if not text.strip() or (
        set(rows[0]).isdisjoint(field_names) if field_names else is_markup
    ):
        raise ValueError("a page starts with a header of field names")
    return Page(HTTPStatus.OK.value, len(rows) - 1, csv_rows=rows)

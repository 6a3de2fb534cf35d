"""Offline tests for the HTTP client. The token and malformed responses are synthetic."""

import gzip
import io
import pickle
import urllib.error
import urllib.request
from email.message import Message
from unittest.mock import Mock
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest

from portal_lake.sources import portal
from portal_lake.sources.portal import (
    PersistentConnection,
    Page,
    PortalClient,
    Response,
    https_get,
)
from tests.fake_portal import TOKEN
from tests.helpers import PORTAL


@pytest.fixture
def waits(monkeypatch: pytest.MonkeyPatch) -> list[float]:
    sleep_seconds = []
    monkeypatch.setattr(portal, "time", Mock(sleep=sleep_seconds.append))
    return sleep_seconds


def fetch_mocked_page(*responses: Response, content_type: str = "json") -> Page:
    return PortalClient(attempts=4, transport=Mock(side_effect=responses)).page(
        PORTAL, "d", content_type, 0, 5
    )


def test_page_request_includes_pagination_order_token_and_timeout():
    transport = Mock(return_value=Response(200, b"[]"))
    PortalClient(app_token=TOKEN, transport=transport).page(
        PORTAL, "ab-12", "json", 4_000, 2_000
    )
    url, headers, timeout = transport.call_args.args
    assert url.startswith(f"https://{PORTAL}/resource/ab-12.json?")
    assert dict(parse_qsl(urlsplit(url).query)) == {
        "$limit": "2000",
        "$offset": "4000",
        "$order": ":id",
    }
    assert (headers, timeout) == ({"X-App-Token": TOKEN}, 60)


def test_dataset_id_is_url_encoded_to_prevent_path_traversal():
    transport = Mock(return_value=Response(404))
    assert PortalClient(transport=transport).descriptor(PORTAL, "../users?x") is None
    assert (
        transport.call_args.args[0] == f"https://{PORTAL}/api/views/..%2Fusers%3Fx.json"
    )


def test_repr_omits_app_token():
    assert TOKEN not in repr(PortalClient(app_token=TOKEN))


def test_retries_back_off_exponentially_and_respect_retry_after(waits):
    page = fetch_mocked_page(
        Response(None),
        Response(429, retry_after=30),
        Response(503),
        Response(200, b"[{}]"),
    )
    assert (page.row_count, waits) == (1, [1, 30, 4])


def test_client_stops_retrying_after_max_attempts(waits):
    assert fetch_mocked_page(*[Response(500)] * 4) == Page(500)


def test_forbidden_response_is_not_retried(waits):
    assert (fetch_mocked_page(Response(403)), waits) == (Page(403), [])


@pytest.mark.parametrize(
    ("content_type", "body"),
    [
        *(("json", body) for body in (b"", b"[{", b'{"error":true}', b"<html>")),
        *(
            ("csv", body)
            for body in (
                b"",
                b"\r\n",
                b'a\n"cut',
                b"\xff",
                b"\n<html>\n<p>Back soon",
                b"{}",
            )
        ),
    ],
)
def test_malformed_response_has_no_row_count(content_type, body, waits):
    assert fetch_mocked_page(
        *[Response(200, body)] * 4, content_type=content_type
    ) == Page(200)


def test_truncated_response_is_retried(waits):
    assert (
        fetch_mocked_page(Response(200, b"[{"), Response(200, b"[{}]")).row_count == 1
    )


@pytest.mark.parametrize(
    ("body", "rows"), [(b"a,b\n", 0), (b"a,b\n\n1,2\n", 1), (b"a\n\n1\n", 2)]
)
def test_csv_row_count_excludes_header(body, rows):
    assert fetch_mocked_page(Response(200, body), content_type="csv").row_count == rows


def test_csv_header_must_contain_a_declared_field(waits):
    transport = Mock(
        side_effect=[
            Response(200, b"Service unavailable\nTry later"),
            Response(200, b"x,n\n1,2"),
        ]
    )
    assert PortalClient(transport=transport).page(
        PORTAL, "d", "csv", 0, 5, ["n"]
    ).csv_rows == [["x", "n"], ["1", "2"]]


def test_empty_page_is_retried_when_rows_are_expected(waits):
    client = PortalClient(
        attempts=2,
        transport=Mock(
            side_effect=[Response(200, b"[]")] * 3 + [Response(200, b"[{}]")]
        ),
    )
    assert [
        client.page(PORTAL, "d", "json", 0, 5, has_rows=True).row_count
        for _ in range(2)
    ] == [None, 1]


@pytest.fixture
def connect(monkeypatch: pytest.MonkeyPatch) -> Mock:
    monkeypatch.setattr(urllib.request, "getproxies", dict)
    monkeypatch.setattr(portal, "HTTPSConnection", connect := Mock())
    return connect


def make_mock_response(status: int, body: bytes = b"") -> Mock:
    return Mock(status=status, headers=Message(), read=lambda: body)


def test_connection_is_reused_for_same_host_until_closed(connect):
    outcomes = [
        make_mock_response(200, b"1"),
        make_mock_response(503),
        ConnectionResetError(),
        make_mock_response(200, b"2"),
        make_mock_response(200, b"3"),
    ]
    connect.return_value.getresponse.side_effect = outcomes
    transport = PersistentConnection()
    responses = [
        transport(f"https://{host}/a?b", {}, 60)
        for host in (PORTAL, PORTAL, PORTAL, "other.example")
    ]
    assert responses == [
        Response(200, b"1"),
        Response(503),
        Response(200, b"2"),
        Response(200, b"3"),
    ]
    assert [call.args[0] for call in connect.call_args_list] == [
        PORTAL,
        PORTAL,
        "other.example",
    ]
    assert connect.return_value.request.call_args.args == ("GET", "/a?b")
    assert vars(pickle.loads(pickle.dumps(transport))) == vars(PersistentConnection())


def test_redirect_is_followed_on_separate_connection(connect, monkeypatch):
    connect.return_value.getresponse.return_value = make_mock_response(301)
    monkeypatch.setattr(portal, "https_get", Mock(return_value=Response(200, b"moved")))
    assert PersistentConnection()(f"https://{PORTAL}/", {}, 60).body == b"moved"


def test_https_get_returns_response_on_success_and_failure(monkeypatch):
    rate_limit_headers = Message()
    gzip_headers = Message()
    rate_limit_headers["Retry-After"], gzip_headers["Content-Encoding"] = "7", "gzip"
    url = f"https://{PORTAL}/"
    outcomes = [
        addinfourl(io.BytesIO(b"[]"), Message(), url, 200),
        addinfourl(io.BytesIO(gzip.compress(b"[]")), gzip_headers, url, 200),
        urllib.error.HTTPError(url, 429, "", rate_limit_headers, None),
        TimeoutError(),
        addinfourl(io.BytesIO(gzip.compress(b"[]")[:-3]), gzip_headers, url, 200),
    ]
    monkeypatch.setattr(
        urllib.request, "urlopen", urlopen := Mock(side_effect=outcomes)
    )
    responses = [https_get(url, {"X-App-Token": TOKEN}, 60) for _ in outcomes]
    assert responses == [
        *[Response(200, b"[]")] * 2,
        Response(429, retry_after=7),
        *[Response(None)] * 2,
    ]
    assert list(urlopen.call_args.args[0].unredirected_hdrs.values()) == [TOKEN]

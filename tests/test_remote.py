"""Test file downloads and paginated fetches. All URLs and responses are synthetic."""

from functools import partial
from io import BytesIO, StringIO
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.operators.columns import literal_table
from starloom.operators.gates import GateError
from starloom.sources import remote, remote_csv
from starloom.sources.remote import FetchOptions
from starloom.trips.extract import extract_paginated
from tests import brute_force
from tests.support import assert_same_rows, collect_rows

URL = "https://feeds.invalid/t.csv"


def make_fake_transport(handler):
    """Build a fake transport from `handler(url, attempt)`, which returns (status, body) parts."""

    def transport(requests_df, attempt):
        rows = [
            (*request, status, 0.0, part, body)
            for request in requests_df.collect()
            for part, (status, body) in enumerate(handler(request.url, attempt))
        ]
        response_ddl = "http_status int, wait_seconds double, part int, body string"
        return literal_table(
            requests_df.sparkSession,
            rows,
            f"{requests_df.schema.toDDL()}, {response_ddl}",
        )

    return transport


def make_paginated_source(num_records, fails=lambda offset, attempt: False):
    """Build a fake paginated source of `num_records` trips, with row indexes as pickup values."""

    def get_page(url, attempt):
        limit, offset = (
            int(parse_qs(urlsplit(url).query)[k][0]) for k in ("$limit", "$offset")
        )
        lines = [
            "tpep_pickup_datetime",
            *map(str, range(num_records)[offset : offset + limit]),
        ]
        return [(503, "Busy") if fails(offset, attempt) else (200, "\n".join(lines))]

    return make_fake_transport(get_page)


def test_fetch_retries_only_failed_requests_and_stores_each_body_once(spark, tmp_path):
    files = [tmp_path / f"{name}.csv" for name in ("ready", "late", "never")]
    files[0].write_text("a\n1\n")
    request_counts = []

    def flaky_transport(requests_df, attempt):
        request_counts.append(requests_df.count())
        if attempt == 3:
            files[1].write_text("a\n2\n")
        return remote.over_network(requests_df, attempt)

    urls = enumerate(file.as_uri() for file in files)
    requests_df = literal_table(spark, urls, "file_id bigint, url string")
    downloads = remote.fetch(
        requests_df, str(tmp_path / "downloads"), transport=flaky_transport
    )
    assert request_counts == [3, 2, 2]
    parts_df = downloads.parts(spark).select("file_id", "attempt", "body")
    assert_same_rows(parts_df, [(0, 1, "a\n1\n"), (1, 3, "a\n2\n")])
    assert collect_rows(downloads.given_up(spark).select("file_id", "body")) == [
        (2, None)
    ]


def test_http_errors_and_truncated_responses_are_failures(monkeypatch):
    class TruncatedResponse(BytesIO):
        status, length = 200, 5

    def raise_503(url, timeout):
        raise HTTPError(url, 503, "busy", {}, BytesIO(b"Try later"))

    for opener, status in (
        (raise_503, 503),
        (lambda url, timeout: TruncatedResponse(b"a\n1"), None),
    ):
        monkeypatch.setattr(remote, "urlopen", opener)
        *_, (last_status, _, _, body) = remote._download(URL, 1, 100)
        assert (last_status, body) == (status, None)


@given(st.lists(st.sampled_from([*'a,"\n\r', "\r\n"]), max_size=40), st.integers(1, 9))
@settings(deadline=None, max_examples=500)
def test_csv_stream_is_split_only_at_record_boundaries(fragments, part_chars):
    body = "".join(fragments)
    parts = remote._split_csv_stream(StringIO(body, newline=""), part_chars)
    records = [record for part in parts for record in brute_force.parse_csv_dicts(part)]
    assert records == brute_force.parse_csv_dicts(body)


def test_large_file_is_downloaded_in_small_parts_and_read_in_order(spark, tmp_path):
    source = tmp_path / "large.csv"
    source.write_text("n,note\n" + "".join(f'{n},"two\nlines"\n' for n in range(3000)))
    transport = partial(remote.over_network, part_chars=1000)
    parts_df = remote_csv.fetch_file(
        spark, source.as_uri(), f"{tmp_path}/in", transport=transport
    )
    assert parts_df.selectExpr("max(length(body))").first()[0] < 2100
    expected = [(n + 1, str(n), "two\nlines") for n in range(3000)]
    assert_same_rows(remote_csv.read_records(parts_df), expected)
    with pytest.raises(ConnectionError, match="after 1 attempts"):
        remote_csv.fetch_file(
            spark, f"{source.as_uri()}x", f"{tmp_path}/in", FetchOptions(1)
        )


def test_interrupted_download_discards_partial_data(spark, tmp_path):
    responses = {1: [(200, "a\nlost"), (None, None)], 2: [(200, "a\n1"), (200, "a\n2")]}
    transport = make_fake_transport(lambda _, attempt: responses[attempt])
    parts_df = remote_csv.fetch_file(spark, URL, str(tmp_path), transport=transport)
    assert_same_rows(remote_csv.read_records(parts_df), [(1, "1"), (2, "2")])
    stored = [
        pq.ParquetFile(path).read()["body"] for path in tmp_path.rglob("*.parquet")
    ]
    assert {body for bodies in stored for body in bodies.to_pylist()} == {
        None,
        "a\n1",
        "a\n2",
    }


def test_responses_from_complete_and_interrupted_attempts_use_zstd_compression(
    spark, tmp_path
):
    responses = {1: [(200, "a\nlost"), (None, None)], 2: [(200, "a\n1")]}
    transport = make_fake_transport(
        lambda url, attempt: responses[attempt if url == URL else 2]
    )
    requests_df = literal_table(
        spark, enumerate([URL, f"{URL}?2"]), "file_id bigint, url string"
    )
    remote.fetch(requests_df, str(tmp_path), transport=transport)
    for attempt in responses:
        footers = map(
            pq.read_metadata, tmp_path.glob(f"attempt-{attempt}/answers/*.parquet")
        )
        row_groups = [
            group for footer in footers for group in footer.to_dict()["row_groups"]
        ]
        assert {
            col["compression"] for group in row_groups for col in group["columns"]
        } == {"ZSTD"}


def test_pagination_covers_exactly_the_requested_rows(spark, tmp_path):
    assert collect_rows(
        remote_csv.build_page_requests(spark, URL, range(0, 1000, 600))
    ) == [
        (0, f"{URL}?$order=:id&$limit=600&$offset=0"),
        (600, f"{URL}?$order=:id&$limit=400&$offset=600"),
    ]
    options = {
        "transport": make_paginated_source(500),
        "page_rows": 40,
        "row_limit": 100,
    }
    parts_df = remote_csv.fetch_pages(spark, URL, str(tmp_path), **options)
    assert_same_rows(parts_df.select("records"), zip([40, 40, 20]))


def test_extract_reads_all_pages_and_preserves_landed_data_on_failure(spark, tmp_path):
    def run_extract(transport):
        return extract_paginated(
            spark, URL, str(tmp_path), FetchOptions(attempts=2), transport, 40
        )

    result = run_extract(
        make_paginated_source(
            120, fails=lambda offset, attempt: (offset, attempt) == (40, 1)
        )
    )
    assert (result.report["pages"], result.report["records"]) == (4, 120)
    with pytest.raises(ConnectionError, match="offset=80"):
        run_extract(make_paginated_source(130, fails=lambda offset, _: offset == 80))
    with pytest.raises(GateError, match="39 rows"):
        run_extract(make_paginated_source(39))
    with pytest.raises(GateError, match="same page"):
        run_extract(make_fake_transport(lambda *_: [(200, "a" + "\n1" * 40)]))
    expected = [(n + 1, str(n), n // 40 + 1, n % 40 + 1) for n in range(120)]
    assert_same_rows(result.tables["raw"].read(spark), expected)

import base64
import gzip
import hashlib
import json
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import PAGE_SCHEMA, prose, read_sample_rows, table
from tests.support.comparing import assert_same_rows
from tests.support.settings import LARGE_SCALE_CONF, configured
from yieldgap.llm import queries, urls, warc, warc_records

CAPTURE_TIME = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
# Synthetic pages, including a hot URL with a third of all captures and attempts at WARC header and record injection.
ROWS = [
    *((n, "http://hot.example/", f"<p>{n % 7}</p>") for n in range(100)),
    *(
        (n, f"https://www.site{n % 9}.example/é/{n}", prose(n, 9))
        for n in range(100, 300)
    ),
    (300, None, None),
    (301, "", ""),
    (
        302,
        "http://odd.example/a b\r\nWARC-Type: revisit\u2028",
        "\r\n\r\nWARC/1.1\r\n\r\n",
    ),
    (303, "http://odd.example/long", prose(1, 200_000)),
    *[(304, "http://odd.example/twice", "same")] * 2,
    (None, "http://odd.example/unnamed", "same"),
]


def reference_records(rows):
    for page_id, _, source in rows:
        payload = (source or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_source in rows
            if other_id is not None and (other_source or "") == (source or "")
        )
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_reference


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    with configured(spark, LARGE_SCALE_CONF):
        warc.write_archive(
            table(spark, PAGE_SCHEMA, ROWS),
            str(archive_dir),
            CAPTURE_TIME,
            file_bytes=20_000,
            block_lines=4,
        )
    return archive_dir


def test_query_round_trips_every_page(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    assert_same_rows(
        queries.warc_round_trip(spark, sample_dir), reference_records(rows)
    )


def test_edge_case_pages_round_trip_through_index(spark, archive):
    records = warc.fetch_records(
        table(spark, PAGE_SCHEMA, ROWS), str(archive)
    ).collect()
    metadata = [
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    ]
    assert_same_rows(metadata, reference_records(ROWS))
    payloads = {page_id: (source or "").encode() for page_id, _, source in ROWS}
    assert all(
        r.payload == (payloads[r.page_id] if r.refers_to is None else None)
        for r in records
    )


def test_lookups_by_url_and_by_prefix(spark, archive):
    def fetch_page_ids(*lookup_urls, **options):
        records_df = warc.fetch_records(
            table(spark, "url string", zip(lookup_urls)), archive, **options
        )
        return sorted(row.page_id for row in records_df.collect())

    assert fetch_page_ids(
        "HOT.example", "site1.example:80/é/100#top", "http://a.aaa/", "http://z.zzz/"
    ) == list(range(101))
    assert fetch_page_ids("http://site2.example/", as_prefix=True) == list(
        range(101, 300, 9)
    )


def test_index_is_sorted_across_shards_with_sparse_secondary_indexes(archive):
    shards = []
    for path in (archive / "index").glob("*.idx"):
        lines = gzip.decompress(path.with_suffix(".cdx.gz").read_bytes()).splitlines()
        shards.append([line.split()[0].decode() for line in lines])
        assert [entry[0] for entry in json.loads(path.read_text())] == shards[-1][::4]
    keys = [key for shard in sorted(shards) for key in shard]
    assert keys == sorted(keys) and len(keys) == len(ROWS)
    assert sum("example,hot)/" in shard for shard in shards) > 3


def test_files_are_valid_warc_and_revisits_reference_responses(archive):
    record_headers = []
    for path in (archive / "records").glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            record_headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            )
            size = int(record_headers[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[size : size + 4] == b"\r\n\r\n"
            )
            remaining = remaining[size + 4 :]
    digests = {
        header["WARC-Record-ID"]: header["WARC-Payload-Digest"]
        for header in record_headers
        if header["WARC-Type"] == "response"
    }
    revisits = [header for header in record_headers if header["WARC-Type"] == "revisit"]
    assert len(revisits) == 95 and all(
        digests[revisit["WARC-Refers-To"]] == revisit["WARC-Payload-Digest"]
        for revisit in revisits
    )


def test_rejects_corrupt_payload():
    record = gzip.decompress(
        warc_records.build_page_record(
            1, "http://a.example/", b"intact", None, "2024-05-06T07:08:09Z"
        )
    )
    with pytest.raises(ValueError, match="damaged"):
        warc_records.parse_page(gzip.compress(record.replace(b"intact", b"broken")))


def test_url_keys_reverse_host(spark):
    expected_keys = {
        "https://u:p@WWW.Sub.Example.org:8080/A?y=1&x=2#z": "org,example,sub:8080)/a?x=2&y=1",
        None: ")/",
    }
    result_df = table(spark, "url string", zip(expected_keys)).select(
        "url", urls.reversed_host_key(col("url"))
    )
    assert dict(result_df.collect()) == expected_keys


@pytest.mark.parametrize("rows", [[], [(1, "a", "tiny"), (2, "b", "tiny")]], ids=len)
def test_handles_empty_input_and_payloads_below_revisit_threshold(
    spark, tmp_path, rows
):
    pages_df = table(spark, PAGE_SCHEMA, rows)
    warc.write_archive(pages_df, str(tmp_path), CAPTURE_TIME, min_revisit_bytes=5)
    assert [
        row.record_type for row in warc.fetch_records(pages_df, str(tmp_path)).collect()
    ] == ["response"] * len(rows)

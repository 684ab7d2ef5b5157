import gzip
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from letterlake.llm import jobs, statements
from letterlake.llm.warc.members import GZIP_MAGIC, ArchiveReader
from letterlake.llm.warc.reader import read_warc, resolve_revisits
from letterlake.llm.warc.writer import write_warc
from letterlake.operators.bounded import create_small_frame
from tests.helpers import collect_sorted
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    assert_matches_query,
    prose,
    with_conflicting_columns,
    write_tables,
)


def make_warc_record(block: bytes, record_type: bytes = b"resource") -> bytes:
    return b"WARC/1.0\r\nwarc-type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        record_type,
        len(block),
        block,
    )


def member(block: bytes, level: int = 6) -> bytes:
    return gzip.compress(make_warc_record(block), level)


def blocks_read_in_splits(content: bytes, split_bytes: int) -> list[bytes]:
    return [
        record.block
        for start in range(0, len(content), split_bytes)
        for gzip_member in ArchiveReader(pa.BufferReader(content)).members_starting_in(
            start, start + split_bytes
        )
        for record in gzip_member.records
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 61, 500, 10**6])
def test_reads_each_record_once_despite_gzip_magic_in_payloads(split_bytes):
    # Synthetic input: uncompressed payloads containing gzip magic bytes, non-WARC gzip data and nested archives.
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        member(b"inner") * 3,
        b"plain",
        member(b"last"),
    ]
    assert (
        blocks_read_in_splits(
            b"".join(member(block, 0) for block in blocks), split_bytes
        )
        == blocks
    )


@pytest.mark.parametrize("split_bytes", [50_001, 300_000])
def test_reads_records_and_nested_archives_larger_than_a_split(split_bytes):
    rng = random.Random(1)
    small_blocks = [rng.randbytes(900) for _ in range(200)]
    blocks = [
        *small_blocks,
        b"".join(map(member, small_blocks)),
        rng.randbytes(1_200_000),
        *small_blocks,
    ]
    assert (
        blocks_read_in_splits(
            b"".join(member(block, 0) for block in blocks), split_bytes
        )
        == blocks
    )


@pytest.mark.parametrize("split_bytes", [7, 100, 10**6])
def test_skips_corrupt_members(split_bytes):
    # Synthetic input: a bad checksum, garbage bytes, a block shorter than its Content-Length and a truncated member.
    corrupt_chunks = [
        member(b"x")[:-8] + bytes(8),
        b"stray",
        gzip.compress(make_warc_record(b"short block")[:-9]),
        member(b"cut")[:-12],
    ]
    content = b"".join(
        member(b"good %d" % i) + chunk for i, chunk in enumerate(corrupt_chunks)
    )
    assert blocks_read_in_splits(content, split_bytes) == [
        b"good %d" % i for i in range(4)
    ]


def test_reads_third_party_archives(spark, tmp_path):
    folder = tmp_path / "crawl é 100%"
    folder.mkdir()
    (folder / "a.warc.gz").write_bytes(
        gzip.compress(
            make_warc_record(b"about", b"warcinfo")
            + make_warc_record(b"both in one member")
        )
    )
    (folder / "empty.warc.gz").write_bytes(b"")
    (folder / "notes.txt").write_bytes(member(b"not an archive by name"))
    assert collect_sorted(
        read_warc(spark, str(folder)), "record_type", "payload", "url", "http_status"
    ) == [
        ("resource", b"both in one member", None, None),
        ("warcinfo", b"about", None, None),
    ]


def test_pages_round_trip_with_small_splits(spark, tmp_path):
    # Synthetic input: a URL that attempts header injection, and a payload that looks like a WARC record.
    pages = [
        (1, "http://a.example/é\r\nWARC-Type: x", prose(1)),
        (2, None, prose(1)),
        (3, "", make_warc_record(b"x").decode()),
    ]
    df = with_conflicting_columns(
        create_small_frame(spark, pages, TABLE_SCHEMAS["pages"]),
        "payload",
        "digest",
        "page",
    )
    folder = tmp_path / "new archives"
    written_df = write_warc(df, str(folder), date=datetime(2025, 1, 2, tzinfo=UTC))
    assert sum(row.records for row in written_df.collect()) == 3
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in folder.glob("*.warc.gz")
    )

    records_df = resolve_revisits(read_warc(spark, str(folder), split_bytes=400))
    assert collect_sorted(
        records_df, "source_key", "record_type", "url", "payload", "original.payload"
    ) == [
        (
            "1",
            "response",
            "http://a.example/%C3%A9%0D%0AWARC-Type:%20x",
            prose(1).encode(),
            None,
        ),
        ("2", "revisit", "about:blank", b"", prose(1).encode()),
        ("3", "response", "about:blank", make_warc_record(b"x"), None),
    ]
    assert set(collect_sorted(records_df, "date", "http_status")) == {
        ("2025-01-02T00:00:00Z", 200)
    }
    with pytest.raises(FileExistsError):
        write_warc(df, str(folder))


@pytest.mark.parametrize("kind", ["shared", "odd", "empty"])
def test_round_trip_job_matches_reference_sql(
    spark, shared_tables, tmp_path, many_slices, kind
):
    payloads = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "x" * 100,
        "é" * 50,
        prose(1, 1_000) * 500,
    ] * 2 + [prose(2)] * 800
    edge_case_pages = [
        {"page_id": 400 - i, "html": html} for i, html in enumerate(payloads)
    ]
    edge_case_pages += [
        edge_case_pages[-1],
        edge_case_pages[-2],
        {"html": prose(2)},
        {"html": prose(3)},
    ]
    folder = (
        shared_tables
        if kind == "shared"
        else write_tables(tmp_path, pages=edge_case_pages if kind == "odd" else [])
    )
    assert_matches_query(
        jobs.warc_round_trip(spark, folder), statements.WARC_ROUND_TRIP_SQL, folder
    )

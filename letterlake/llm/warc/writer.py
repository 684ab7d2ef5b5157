"""Write pages to WARC archives, deduplicating payloads with revisit records."""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlake.llm.columns import named, sanitize_text
from letterlake.llm.warc.members import BLANK_LINE, GZIP_WINDOW
from letterlake.operators.joins import salted_lookup_join
from letterlake.sources import files
from letterlake.sources.scratch import materialize

# Below this size, a payload takes less space than the revisit headers that would replace it.
MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 4

# Standard WARC profile for revisits identified by matching payload digests.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"


def write_warc(
    pages_df: DataFrame,
    folder: str,
    key_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one WARC record per row to a new folder, and return each output `file` with its `records` count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest key is written as the
    response and the rest as revisits. Null keys sort last, and ties are broken by URL. Rows with the same key, URL
    and payload produce identical records. Null HTML is written as an empty payload and a missing URL as
    about:blank. Characters that are invalid in a header are percent-encoded, and payloads are never truncated.
    Other columns are ignored, and empty input produces a folder with no archives.

    Each task writes to a hidden temporary file and renames it on completion, so a failed task leaves no partial
    archive. A `_SUCCESS` marker is written once the output is complete.
    """
    spark = pages_df.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists; archives are only written to a new folder"
        )

    payload = sanitize_text(html_col).cast("binary")
    page = F.struct(
        named(key_col).isNull().alias("unkeyed"),
        named(key_col).alias("key"),
        named(url_col).alias("url"),
    )
    hashed_df = pages_df.select(
        page.alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    digest_counts_df = hashed_df.groupBy("digest").agg(
        F.min("page").alias("first"), F.count("*").alias("copies")
    )
    joined_df = salted_lookup_join(
        hashed_df,
        materialize(digest_counts_df.filter("copies > 1")),
        ["digest"],
        "copies",
    )

    is_revisit = (F.length("payload") >= min_revisit_bytes) & (
        F.col("first") != F.col("page")
    )
    records_df = joined_df.select(
        "digest",
        _identity(F.col("page")).alias("page"),
        F.when(is_revisit, _identity(F.col("first"))).alias("original"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("body"),
        F.length("payload").alias("payload_bytes"),
    )
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_part, folder=files.as_uri(spark, folder), date=timestamp
    )
    manifest_df = materialize(
        records_df.mapInArrow(write_partition, "file string, records bigint")
    )
    files.write_bytes(spark, f"{folder}/_SUCCESS", b"")
    return manifest_df


def _identity(page: Column) -> Column:
    """Build a struct of the page's key and URL as strings, plus a deterministic hash used as its record ID."""
    key = page["key"].cast("string").alias("key")
    url = page["url"].cast("string").alias("url")
    return F.struct(
        key,
        url,
        F.md5(F.concat_ws("\n", "digest", F.coalesce(key, F.lit("")), url)).alias("id"),
    )


def _write_part(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_system, path = FileSystem.from_uri(folder)
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    record_count = 0
    file_system.create_dir(path)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for batch in chain([first_batch], batches):
            records = (_serialize_record(date=date, **row) for row in batch.to_pylist())
            stream.write(
                b"".join(
                    zlib.compress(record, COMPRESSION_LEVEL, GZIP_WINDOW)
                    for record in records
                )
            )
            record_count += len(batch)
    file_system.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch(
        {"file": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def _serialize_record(
    digest: str,
    page: dict,
    original: dict | None,
    body: bytes,
    payload_bytes: int,
    date: str,
) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}"
    block = http_header.encode() + BLANK_LINE + body
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Source-Key": page["key"] and quote(page["key"], punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": original and REVISIT_PROFILE,
        "WARC-Refers-To": original and _record_id(original),
        "WARC-Refers-To-Target-URI": original and _target_uri(original),
        "WARC-Refers-To-Date": original and date,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *[
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ],
        ]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def _record_id(page: dict) -> str:
    return f"<{uuid.UUID(page['id'], version=3).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or UNKNOWN_URL, punctuation)

"""Splittable WARC reader: each task reads the records that start within its byte range of an archive."""

from collections.abc import Iterator, Sequence
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from letterlake.llm.batches import SLICE_BYTES
from letterlake.llm.columns import (
    ROW_STRUCT_COLUMN,
    nest_input_columns,
    named,
    unnest_input_columns,
)
from letterlake.llm.warc.members import (
    BLANK_LINE,
    ArchiveReader,
    WarcRecord,
    parse_header_fields,
)
from letterlake.operators.joins import salted_lookup_join
from letterlake.sources.scratch import materialize

SPLIT_BYTES = 128 * 2**20

# Columns that map directly to WARC header fields. `warc-source-key` is an extension specific to this library.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "refers_to_record": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "source_key": "warc-source-key",
}
RECORDS_SCHEMA = pa.schema(
    {"file": pa.string(), "offset": pa.int64(), "member_bytes": pa.int64()}
    | dict.fromkeys(HEADER_COLUMNS, pa.string())
    | {"http_status": pa.int32(), "content_type": pa.string(), "payload": pa.binary()}
)


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the `*.warc.gz` files in a folder into a DataFrame with `RECORDS_SCHEMA`, one row per record.

    The result does not depend on `split_bytes`, and records may be larger than a split. `payload` is the archived
    HTTP body, or the entire content block for non-HTTP records. Missing fields are null, and a folder with no
    archives returns an empty DataFrame. Bytes outside valid gzip members are skipped; use `offset` and
    `member_bytes` to detect the gaps.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
        .where("length > 0")
    )
    offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits_df = materialize(
        files_df.select(
            F.col("_metadata.file_path").alias("file"),
            F.explode(offsets).alias("start"),
        )
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from _read_range(
                    split["file"], split["start"], split["start"] + split_bytes
                )

    partitioned_df = splits_df.repartitionByRange(
        max(splits_df.count(), 1), "file", "start"
    )
    return partitioned_df.mapInArrow(read_splits, from_arrow_schema(RECORDS_SCHEMA))


def resolve_revisits(
    records_df: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an `original` struct containing `columns` from the record that each revisit refers to.

    `original` is null for non-revisit records and when the referenced record is not in the input. The input is
    scanned three times, so materialize it first. The join is salted to avoid skew from heavily duplicated payloads.
    """
    revisit_counts_df = records_df.groupBy(
        F.col("refers_to_record").alias("target")
    ).agg(F.count("*").alias("revisits"))
    candidates_df = records_df.groupBy(F.col("record_id").alias("target")).agg(
        F.min(F.struct(*map(named, columns))).alias("original")
    )
    originals_df = materialize(candidates_df.join(revisit_counts_df, "target"))
    # Non-revisit records use their own ID as the join key to avoid skew on a single null key.
    keyed_df = nest_input_columns(
        records_df,
        target=F.coalesce("refers_to_record", "record_id"),
        own=F.col("record_id"),
    )
    is_revisit = F.col(ROW_STRUCT_COLUMN)["refers_to_record"].isNotNull()
    joined_df = salted_lookup_join(keyed_df, originals_df, ["target"], "revisits")
    return unnest_input_columns(
        joined_df, original=F.when(is_revisit, F.col("original"))
    )


def _read_range(uri: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    # Spark leaves non-ASCII characters unescaped in URIs, but Arrow rejects them.
    file_system, path = FileSystem.from_uri(quote(uri, punctuation))
    rows, buffered_bytes = [], 0
    with file_system.open_input_file(path) as file:
        for member in ArchiveReader(file).members_starting_in(start, end):
            location = {
                "file": uri,
                "offset": member.start,
                "member_bytes": member.end - member.start,
            }
            rows += [location | _record_to_row(record) for record in member.records]
            buffered_bytes += location["member_bytes"] + sum(
                len(record.block) for record in member.records
            )
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)


def _record_to_row(record: WarcRecord) -> dict:
    header_values = {
        column: record.fields.get(field) for column, field in HEADER_COLUMNS.items()
    }
    content_type = record.fields.get("content-type")
    if not (content_type or "").startswith("application/http"):
        return header_values | {"content_type": content_type, "payload": record.block}
    http_header, _, body = record.block.partition(BLANK_LINE)
    status = http_header.partition(b" ")[2][:3]
    return header_values | {
        "http_status": int(status) if status.isdigit() else None,
        "content_type": parse_header_fields(http_header).get("content-type"),
        "payload": body,
    }

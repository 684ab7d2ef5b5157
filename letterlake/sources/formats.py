"""Readers and writers for partitioned Parquet tables and CSV files."""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letterlake.errors import MissingDataError
from letterlake.functions.scalars import parse_number
from letterlake.session import default_setting
from letterlake.sources import files
from letterlake.sources.schemas import as_ddl

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

NUMBER_PATTERNS = {
    "int": r" *[+-]?[0-9]+ *",
    "double": r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *",
}

# Landing files are hash-distributed across this many directories, regardless of the file count.
NUM_LANDING_FOLDERS = 32

# Each task keeps a file open for up to `OPEN_FILES` partitions and buffers at most one row group per file.
MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32
ROW_GROUP_BYTES = 16 * 2**20

# Hexadecimal key hashes dominate the lake's size. Zstandard halves them, while Snappy does not compress them.
PARQUET_OPTIONS = {"parquet.block.size": ROW_GROUP_BYTES, "compression": "zstd"}


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers in this context, so tasks write partition files without sorting first.

    Spark falls back to sorting the remaining rows once a task has `OPEN_FILES` files open.
    """
    return default_setting(spark, MAX_WRITERS_SETTING, OPEN_FILES)


def overwrite_partitions(frame: DataFrame, path: str, by: str) -> None:
    """Overwrite only the partitions present in the DataFrame (dynamic partition overwrite).

    Rows with a null partition value are dropped. The data is not repartitioned by the partition
    column, because that would shuffle an entire year into a single task.
    """
    writer = frame.filter(F.col(by).isNotNull()).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    with concurrent_output_writers(frame.sparkSession):
        writer.options(**PARQUET_OPTIONS).parquet(
            path, mode="overwrite", partitionBy=by
        )


def replace_table(frame: DataFrame, path: str, by: str | None = None) -> None:
    """Overwrite the entire table, including partitions that are not present in the DataFrame."""
    writer = frame.write.option("partitionOverwriteMode", "static")
    with concurrent_output_writers(frame.sparkSession):
        writer.options(**PARQUET_OPTIONS).parquet(
            path, mode="overwrite", partitionBy=by
        )


def require_partitions(spark: SparkSession, path: str, by: str) -> None:
    if not files.has_partitions(spark, path, by):
        raise MissingDataError(f"the table at {path} has no partition of {by}")


def read_partitioned(
    spark: SparkSession,
    path: str,
    by: str,
    schema: StructType,
    allow_empty: bool = False,
) -> DataFrame:
    """Read a partitioned table, restoring the partition column to its declared type."""
    if not allow_empty:
        require_partitions(spark, path, by)
    elif not files.has_partitions(spark, path, by):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_csv(frame: DataFrame, path: str) -> None:
    frame.write.options(**CSV_DIALECT).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by `write_csv`, including multiline fields."""
    return spark.read.options(**CSV_DIALECT, multiLine=True).csv(path, schema)


def _parse_field(name: str, data_type: str) -> Column:
    """Parse a string column explicitly, because the CSV reader would accept 'NaN' or '5f' as numbers."""
    if data_type == "string":
        return F.col(name)
    return parse_number(name, NUMBER_PATTERNS[data_type], data_type).alias(name)


def write_landing_files(
    deliveries_df: DataFrame, folder: str, name: str, content: str
) -> None:
    """Write each row's content to its own file in a new directory, which all executors must be able to access via Arrow.

    File names are percent-encoded and given a prefix and suffix, so they are valid on any file system and never treated
    as hidden or compressed. Task retries are idempotent, and the `_SUCCESS` marker is written after the last file.
    """
    spark = deliveries_df.sparkSession
    uri = files.as_uri(spark, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for batch in batches:
            for bucket, file_name, text in zip(*batch.columns, strict=True):
                file_system.create_dir(f"{path}/{bucket}")
                target_path = (
                    f"{path}/{bucket}/landed-{quote(file_name.as_py(), safe='')}.txt"
                )
                with file_system.open_output_stream(target_path) as stream:
                    stream.write(text.as_buffer())
            yield pa.record_batch({"files": [len(batch)]})

    bucketed_df = deliveries_df.select(
        F.pmod(F.hash(name), F.lit(NUM_LANDING_FOLDERS)).alias("folder"), name, content
    )
    bucketed_df.mapInArrow(write_batches, "files bigint").agg(F.sum("files")).first()
    files.write_bytes(spark, f"{folder}/_SUCCESS", b"")


def read_delivered_csv(
    spark: SparkSession, folder: str, columns: dict[str, str], landed: bool = False
) -> DataFrame:
    """Read a directory of CSV files, mapping columns by position and adding the file name as `_source_file`.

    Set `landed` for a directory written by `write_landing_files` to recover the original file names. Empty, missing
    or unparseable fields become null and the row is kept.
    """
    reader = spark.read.options(**CSV_DIALECT, recursiveFileLookup=landed)
    raw_df = reader.csv(folder, as_ddl(dict.fromkeys(columns, "string")))
    # Spark returns the file name URI-encoded.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    if landed:
        file_name = F.url_decode(F.regexp_extract(file_name, r"^landed-(.*)\.txt$", 1))
    return raw_df.select(
        *[_parse_field(*column) for column in columns.items()],
        file_name.alias("_source_file"),
    )


def read_published_csv(
    spark: SparkSession, path: str, columns: dict[str, str]
) -> DataFrame:
    """Read one CSV file of any size as a single batch, mapping columns by header and numbering rows in file order."""
    raw_df = spark.read.options(**CSV_DIALECT).csv(path)
    # A file split has fewer rows than bytes, so adding its start offset keeps row numbers unique across splits.
    partition_row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    ingestion_cols = {
        "linha": F.col("_metadata.file_block_start") + partition_row_index,
        "lote": F.lit(1),
    }
    return raw_df.select(
        *[
            (
                ingestion_cols[name].alias(name)
                if name in ingestion_cols
                else _parse_field(name, data_type)
            )
            for name, data_type in columns.items()
        ]
    )

"""Move small tables between Spark and the driver, with a row limit on collection."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from letterlake.errors import TooLargeError


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising `TooLargeError` rather than truncating if there are more than `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(f"expected at most {limit} {description}, found more")
    return rows


def create_small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size for the optimizer from a few local rows, such as fitted values or summaries."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

"""Test corpus builders and helpers for comparing operators against reference tokenizers and SQL queries."""

import base64
import os
import random
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from letterlake.llm.tokens.pretokens import SPLIT_PATTERN
from letterlake.operators.bounded import create_small_frame

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# Synthetic texts covering whitespace variants, contractions, special tokens and recently added Unicode letters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "  lead and trail  ",
    "it's 'tis we'll've ''s I'M don't'",
    "no\xa0break em　wide  line\x85next \x1cfile",
    "Ünïcödé İstanbul ΣΟΦΟΣ 漢字かな 👩‍👩‍👧 é ١٢٣ ½ a౜b \U00011de0",
    "a<|endoftext|>b <|endoftext|><|endoftext|>  <|endoftext <|endoftext|>",
    "nul\x00byte",
    "a" * 5_000,
    " " * 3_000 + "x",
]

# Names that the operators use for intermediate columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "count",
    "label",
    "features",
    "probability",
    "line",
    "site",
    "rank",
    "_salt",
    "a.b",
    "c`d",
]


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_small_frame(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        *[
            F.lit("mine").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]
        ],
        "*",
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert {row[name] for row in df.collect() for name in CONFLICTING_COLUMN_NAMES} == {
        "mine"
    }


def column(df: DataFrame, name: str) -> list:
    """Collect the values of a column, ordered by doc_id."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def prose(seed: int, words: int = 80) -> str:
    """Generate synthetic sentences with a typical stop word ratio, ten words per line."""
    rng = random.Random(seed)

    def random_word() -> str:
        syllables = rng.choices(
            ["ba", "ne", "ri", "so", "tu", "mel", "kan", "vor"], k=rng.randint(2, 4)
        )
        return (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.25
            else "".join(syllables)
        )

    return "\n".join(
        " ".join(random_word() for _ in range(10)).capitalize() + "."
        for _ in range(words // 10)
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the source tables as Parquet and return the directory path. Columns omitted from a row are null."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(source_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def assert_matches_query(df: DataFrame, query: str, source_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert sorted(map(tuple, df.collect()), key=repr) == sorted(
            expected.fetchall(), key=repr
        )


@cache
def rank_library(name: str) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def merge_library(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    if name.endswith(".tiktoken"):
        return rank_library(name).encode_ordinary(text or "")
    return merge_library(name).encode(text or "", add_special_tokens=False).ids

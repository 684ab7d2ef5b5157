"""Boilerplate removal: drop lines that appear on too large a fraction of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlake.llm.columns import (
    ROW_STRUCT_COLUMN,
    nest_input_columns,
    let,
    named,
    unnest_input_columns,
)
from letterlake.operators.joins import salted_lookup_join
from letterlake.sources.scratch import materialize

MAX_PAGE_SHARE = 0.01

# On a small site every line exceeds the share threshold, so boilerplate must also appear on at least this many pages.
MIN_PAGES = 5

WHITESPACE_CHARS = " \t\r\f\v"
PAGE_KEY = ["page_id", "page_content"]


def extract_host(url: Column) -> Column:
    """Return the URL's lower-cased host without a leading `www.`, or null if it has no host."""
    authority = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#\s]*)",
        1,
    )
    return F.nullif(F.regexp_replace(authority, r":\d*$", ""), F.lit(""))


def remove_boilerplate(
    pages: DataFrame,
    host: str = "host",
    text: str = "text",
    key: str = "doc_id",
    max_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines that appear on more than `max_share` of a host's pages, and add `n_removed_lines`.

    Lines are trimmed for comparison and counted once per page. Blank lines are kept, as are lines at exactly
    `max_share` or on fewer than `min_pages` pages. Every row, including duplicates, counts as a page and is
    returned: null text stays null, and a page containing only boilerplate becomes empty. Pages with a null host
    form one site. `key` only distributes copies of a page across tasks, so it may be null or non-unique. Empty
    input gives empty output, and other columns pass through regardless of their names.

    Lines are shuffled as 64-bit hashes after map-side aggregation; texts of any length are shuffled only once.
    """
    site_hash = F.xxhash64(named(host))
    nested_df = nest_input_columns(
        pages,
        site=site_hash,
        page_id=F.xxhash64(named(key)),
        page_content=F.xxhash64(site_hash, named(text)),
    )
    content = F.col(ROW_STRUCT_COLUMN)[text].cast("string")
    lines = F.split(content, "\n")
    hashed_df = nested_df.select(
        "site", *PAGE_KEY, F.transform(lines, _line_hash).alias("lines")
    )

    occurrences = hashed_df.select(
        "site", *PAGE_KEY, F.posexplode("lines").alias("place", "line")
    ).dropna(subset="line")
    matches = salted_lookup_join(
        occurrences,
        _find_boilerplate_lines(hashed_df, max_share, min_pages),
        ["site", "line"],
        "pages",
        "inner",
    )
    # Materialize so both sides of the final join are plain shuffles, which Spark can split if duplicates cause skew.
    removals = materialize(
        matches.groupBy(*PAGE_KEY).agg(F.collect_set("place").alias("removed"))
    )

    def join_remaining_lines(all_lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "removed"
        )
        return F.array_join(F.transform(kept_indices, lambda i: all_lines[i]), "\n")

    cleaned_text = F.when(F.col("removed").isNull(), content).otherwise(
        let(lines, join_remaining_lines)
    )
    removed_count = F.coalesce(F.array_size("removed"), F.lit(0)).cast("bigint")
    return unnest_input_columns(
        nested_df.join(removals, PAGE_KEY, "left"),
        **{text: cleaned_text},
        n_removed_lines=removed_count
    )


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(WHITESPACE_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_boilerplate_lines(
    hashed_df: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return each site's boilerplate line hashes, with the number of `pages` containing each."""
    page_lines = hashed_df.select(
        "site", F.explode(F.array_compact(F.array_distinct("lines"))).alias("line")
    )
    frequent_lines = (
        page_lines.groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    site_totals = (
        hashed_df.groupBy("site")
        .agg(F.count("*").alias("site_pages"))
        .filter(F.col("site_pages") >= min_pages)
    )
    line_stats = salted_lookup_join(
        frequent_lines, materialize(site_totals), ["site"], "site_pages", "inner"
    )
    return materialize(
        line_stats.filter(F.col("pages") / F.col("site_pages") > max_share).drop(
            "site_pages"
        )
    )

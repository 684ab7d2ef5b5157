"""Flatten nested payloads from the territorial register and the statistics API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterlake.functions.scalars import parse_number

DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"

_ENTRY_SCHEMA = "struct<localidade struct<id string>, serie map<string, string>>"
_PAGE_SCHEMA = f"array<struct<resultados array<struct<series array<{_ENTRY_SCHEMA}>>>>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def flatten_register(register_df: DataFrame) -> DataFrame:
    """Return one flat row per municipality, taking all state fields from the first non-null `uf` struct."""
    state = F.coalesce(
        "microrregiao.mesorregiao.uf", "regiao_imediata.regiao_intermediaria.uf"
    )
    return register_df.select(
        F.col("id").alias("id_municipio"),
        F.col("nome").alias("nome_municipio"),
        state["sigla"].alias("sigla_uf"),
        state["nome"].alias("nome_uf"),
        state["regiao"]["nome"].alias("regiao"),
        F.col("microrregiao.mesorregiao.nome").alias("mesorregiao"),
        F.col("microrregiao.nome").alias("microrregiao"),
        F.col("regiao_imediata.regiao_intermediaria.nome").alias(
            "regiao_intermediaria"
        ),
    )


def parse_series_entries(responses_df: DataFrame) -> DataFrame:
    """Extract the first period and value of each series entry, skipping malformed responses.

    `place` is a sort key that orders entries by response ID, then by position within the response.
    """
    # Parsing the body directly would return partial results if it had trailing text or a schema mismatch.
    # Wrapping it in an envelope makes any such error mark the whole response as corrupt.
    envelope = F.concat(F.lit('{"page":'), "corpo", F.lit(',"complete":true}'))
    parsed = F.from_json(
        envelope,
        f"page {_PAGE_SCHEMA}, complete boolean, broken string",
        _STRICT_JSON_OPTIONS,
    )
    page = F.when(
        F.col("body.complete") & F.col("body.broken").isNull(), F.col("body.page")
    )
    results = F.flatten(F.array_compact(page["resultados"]))
    entries = F.flatten(F.array_compact(results["series"]))
    return (
        responses_df.select("id_resposta", "variavel", parsed.alias("body"))
        .select(
            "id_resposta",
            "variavel",
            F.posexplode_outer(entries).alias("position", "entry"),
        )
        .filter(F.col("entry.localidade.id").isNotNull() & (F.size("entry.serie") > 0))
        .select(
            "variavel",
            F.col("entry.localidade.id").alias("id_municipio"),
            F.struct("id_resposta", "position").alias("place"),
            F.get(F.map_keys("entry.serie"), 0).alias("periodo"),
            parse_number(
                F.get(F.map_values("entry.serie"), 0), DECIMAL_PATTERN, "double"
            ).alias("valor"),
        )
    )

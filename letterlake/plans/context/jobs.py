"""Build the context tables. Parsing the API payloads is expensive, so each table is stored as a snapshot."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letterlake.functions.scalars import bucket_by_lower_bounds, round_half_even
from letterlake.operators.ordering import first_per_key
from letterlake.operators.reshaping import repartition_if_small
from letterlake.sources import files, formats
from letterlake.sources.payloads import flatten_register, parse_series_entries
from letterlake.sources.workspace import StoredTable, Workspace

# Statistics API variables mapped to their output columns.
DEMOGRAPHIC_VARIABLES = {
    "populacao": "populacao_2022",
    "area": "area_km2",
    "densidade": "densidade_hab_km2",
}
CONTEXT_VARIABLES = {
    **DEMOGRAPHIC_VARIABLES,
    "alfabetizacao_15mais": "taxa_alfabetizacao_15mais",
    "pib": "pib_mil_reais",
}

# Each task sorts all the entries it parses, which are about 20 times the size of the stored responses.
RESPONSE_BYTES_PER_TASK = 4 * 2**20

# Population band labels, keyed by lower bound.
POPULATION_BANDS = {
    0: "Ate 5 mil",
    5_000: "5-10 mil",
    10_000: "10-20 mil",
    20_000: "20-50 mil",
    50_000: "50-100 mil",
    100_000: "100-500 mil",
    500_000: "Acima de 500 mil",
}


def pivot_census_variables(
    responses: DataFrame, variable_columns: dict[str, str]
) -> DataFrame:
    """Pivot to one row per municipality present in any variable, keeping the first value of each variable.

    A single aggregation replaces a deduplication and a chain of full outer joins.
    """
    entries = parse_series_entries(
        responses.filter(F.col("variavel").isin(*variable_columns))
    )
    return entries.groupBy("id_municipio").agg(
        *[
            F.min_by(
                "valor", F.when(F.col("variavel") == variable, F.col("place"))
            ).alias(column)
            for variable, column in variable_columns.items()
        ]
    )


def build_context(register: DataFrame, responses: DataFrame) -> DataFrame:
    """Enrich registered municipalities with census values, GDP per capita, log transforms and population band."""
    population = F.col("populacao_2022")
    gdp_per_capita = F.col("pib_per_capita")
    return (
        flatten_register(register)
        .select(
            "id_municipio",
            "nome_municipio",
            "sigla_uf",
            "regiao",
            "regiao_intermediaria",
        )
        .join(
            pivot_census_variables(responses, CONTEXT_VARIABLES), "id_municipio", "left"
        )
        .withColumn(
            "pib_per_capita",
            round_half_even(F.try_divide(F.col("pib_mil_reais") * 1000, population), 2),
        )
        .withColumns(
            {
                "log_populacao": F.when(population >= 0, F.log1p(population)),
                "log_pib_per_capita": F.when(
                    gdp_per_capita >= 0, F.log1p(gdp_per_capita)
                ),
                "porte_municipio": bucket_by_lower_bounds(population, POPULATION_BANDS),
            }
        )
    )


def _read_api_responses(workspace: Workspace) -> DataFrame:
    size_bytes = files.get_size_bytes(
        workspace.spark, workspace.source_path("agregados")
    )
    return repartition_if_small(
        workspace.source("agregados"),
        "id_resposta",
        math.ceil(size_bytes / RESPONSE_BYTES_PER_TASK),
    )


def stored_context(workspace: Workspace, force: bool = False) -> StoredTable:
    """Return the context snapshot, parsing the responses only if it is missing or `force` is set."""
    return workspace.snapshot(
        "context/municipal",
        lambda: build_context(
            workspace.source("localidades"), _read_api_responses(workspace)
        ),
        force=force,
    )


def locality_hierarchy_flatten(
    spark: SparkSession, source_dir: str, force: bool = False
) -> DataFrame:
    """Flatten the territorial register to one row per municipality."""
    workspace = Workspace.open(spark, source_dir)
    table = workspace.snapshot(
        "context/localities",
        lambda: flatten_register(workspace.source("localidades")),
        force=force,
    )
    return workspace.read(table)


def census_series_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten the statistics API responses, keeping the first value per variable and municipality."""
    entries = parse_series_entries(
        _read_api_responses(Workspace.open(spark, source_dir))
    )
    return first_per_key(
        entries, ["variavel", "id_municipio"], "place", ["periodo", "valor"]
    )


def demography_outer_merge(
    spark: SparkSession, source_dir: str, force: bool = False
) -> DataFrame:
    """Return population, area and density per municipality, stored as a CSV snapshot."""
    workspace = Workspace.open(spark, source_dir)

    def write_snapshot(path: str) -> StructType:
        demography = pivot_census_variables(
            _read_api_responses(workspace), DEMOGRAPHIC_VARIABLES
        )
        formats.write_csv(demography, path)
        return demography.schema

    table = workspace.ensure("context/demography", write_snapshot, force=force)
    # Municipality codes are never null, so a null here is an empty string that the CSV reader parsed as null.
    return formats.read_csv(spark, table.path, table.schema).fillna(
        {"id_municipio": ""}
    )


def municipal_context(
    spark: SparkSession, source_dir: str, force: bool = False
) -> DataFrame:
    """Return location, demographics, adult literacy and GDP for each registered municipality."""
    workspace = Workspace.open(spark, source_dir)
    return workspace.read(stored_context(workspace, force))

"""Business keys, standardisation and data quality rules for the five source tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlake.functions.hashing import record_hash
from letterlake.functions.scalars import lookup, nan_to_null, round_half_even
from letterlake.operators.quality import apply_rules
from letterlake.settings import NETWORK_NAMES, VALID_YEARS

KEY_RULE = "_dq_chave_valida"
RATE_RULE = "_dq_taxa_valida"
YEAR_RULE = "_dq_ano_valido"


@dataclass(frozen=True)
class Entity:
    """Base class for result and target tables. Its transformations support both batch and streaming DataFrames."""

    name: str
    business_key: tuple[str, ...]
    code: str | None

    def standard_columns(self, columns: list[str]) -> dict[str, Column]:
        raise NotImplementedError

    def rules(self) -> dict[str, Column]:
        raise NotImplementedError

    def to_bronze(
        self, raw_df: DataFrame, run_time: datetime, source: Column | None = None
    ) -> DataFrame:
        """Drop rows with a null year and add the business key hash and lineage columns, leaving values unchanged."""
        return raw_df.filter(F.col("ano").isNotNull()).withColumns(
            {
                "_record_hash": record_hash(self.business_key),
                "_source_file": F.lit(self.name) if source is None else source,
                "_ingestion_timestamp": F.lit(run_time),
            }
        )

    def to_silver(self, bronze_df: DataFrame, run_time: datetime) -> DataFrame:
        """Standardise every bronze row and add a flag column for each data quality rule."""
        double_cols = [
            name for name, data_type in bronze_df.dtypes if data_type == "double"
        ]
        standardised_df = (
            bronze_df.withColumns({name: nan_to_null(name) for name in double_cols})
            .withColumns(self.standard_columns(bronze_df.columns))
            .withColumn("_silver_processed_at", F.lit(run_time))
        )
        return apply_rules(
            standardised_df,
            {**self.rules(), YEAR_RULE: F.col("ano").between(*VALID_YEARS)},
        )


@dataclass(frozen=True)
class ResultEntity(Entity):
    """A table of measured results. Rows must have a code of the expected length and a rate between 0 and 100."""

    code_length: int

    def standard_columns(self, columns: list[str]) -> dict[str, Column]:
        return {
            "taxa_alfabetizacao": round_half_even("taxa_alfabetizacao", 2),
            "media_portugues": round_half_even("media_portugues", 2),
            "rede_desc": F.coalesce(lookup("rede", NETWORK_NAMES), "rede"),
        }

    def rules(self) -> dict[str, Column]:
        return {
            KEY_RULE: F.length(self.code) == self.code_length,
            RATE_RULE: F.col("taxa_alfabetizacao").between(0, 100),
        }


@dataclass(frozen=True)
class TargetEntity(Entity):
    """A table of agreed targets. There is no rate rule: targets are useful even if the result is missing or invalid."""

    def standard_columns(self, columns: list[str]) -> dict[str, Column]:
        return {
            name: round_half_even(name, 2)
            for name in columns
            if name.startswith("meta_alfabetizacao_")
        }

    def rules(self) -> dict[str, Column]:
        return {KEY_RULE: F.col(self.code).isNotNull() if self.code else F.lit(True)}


MUNICIPAL_RESULTS = ResultEntity(
    "indicador_municipio", ("ano", "id_municipio", "serie", "rede"), "id_municipio", 7
)
STATE_RESULTS = ResultEntity(
    "indicador_uf", ("ano", "sigla_uf", "serie", "rede"), "sigla_uf", 2
)
MUNICIPAL_TARGETS = TargetEntity(
    "meta_municipio", ("ano", "id_municipio", "rede"), "id_municipio"
)
STATE_TARGETS = TargetEntity("meta_uf", ("ano", "sigla_uf", "rede"), "sigla_uf")
COUNTRY_TARGETS = TargetEntity("meta_nacional", ("ano", "rede"), None)

ENTITIES = (
    MUNICIPAL_RESULTS,
    STATE_RESULTS,
    MUNICIPAL_TARGETS,
    STATE_TARGETS,
    COUNTRY_TARGETS,
)

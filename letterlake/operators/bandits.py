"""Multi-armed bandit policies that learn the best intervention (arm) for each profile from the decision log.

The log is aggregated to one row per profile and intervention, and every policy operates on that small table.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlake.functions.aggregates import deterministic_sum, sum_or_zero, varies
from letterlake.functions.hashing import normal_draw, uniform_draw
from letterlake.functions.scalars import as_flag, constant, round_half_even
from letterlake.operators.bounded import collect_bounded
from letterlake.operators.joins import skew_aware_join
from letterlake.operators.ordering import last_per_key, with_running_totals
from letterlake.settings import SEED
from letterlake.sources.scratch import materialize

MAX_INTERVENTIONS = 1_000
ARM_COLUMN = "id_intervencao"

# Standard deviation of the prior on an untried intervention's reward, in percentage points.
PRIOR_STDDEV = 3.0


@dataclass(frozen=True)
class EpsilonSchedule:
    """Exploration rate that begins at `start` and is multiplied by `decay` per decision, down to `floor`."""

    start: float = 0.3
    decay: float = 0.999
    floor: float = 0.02


DEFAULT_EPSILON_SCHEDULE = EpsilonSchedule()


@dataclass(frozen=True)
class Catalogue:
    """The available interventions, sorted by ID. The list is small enough to inline in query plans as literals."""

    ids: list[int]
    names: list[str]
    costs: list[float]

    @classmethod
    def of(cls, interventions_df: DataFrame) -> Self:
        rows = sorted(
            collect_bounded(
                interventions_df.select(ARM_COLUMN, "nome", "custo_relativo"),
                MAX_INTERVENTIONS,
                "interventions",
            )
        )
        return cls(
            [row[ARM_COLUMN] for row in rows],
            [row.nome for row in rows],
            [row.custo_relativo for row in rows],
        )

    def id_array(self) -> Column:
        return constant(self.ids, "array<bigint>")

    def name_of(self, arm: Column) -> Column:
        return F.get(constant(self.names, "array<string>"), self._place(arm))

    def cost_of(self, arm: Column) -> Column:
        return F.get(constant(self.costs, "array<double>"), self._place(arm))

    def _place(self, arm: Column) -> Column:
        return F.array_position(self.id_array(), arm).cast("int") - 1


def _distinct_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def filter_valid_decisions(
    log_df: DataFrame, catalogue: Catalogue, *extra_cols: str
) -> DataFrame:
    """Return deduplicated decisions that have a profile, a finite reward and an intervention in the catalogue.

    Supports both batch and streaming DataFrames.
    """
    valid_df = log_df.filter(
        F.col("perfil").isNotNull()
        & (F.abs("recompensa") < float("inf"))
        & F.col(ARM_COLUMN).isin(catalogue.ids)
    ).select("id_decisao", "perfil", ARM_COLUMN, "recompensa", *extra_cols)
    if not log_df.isStreaming:
        return valid_df.distinct()
    # Streaming deduplication has no map-side aggregation, so deduplicate each Arrow batch before the shuffle.
    return valid_df.mapInArrow(_distinct_per_batch, valid_df.schema).dropDuplicates(
        ["id_decisao"]
    )


def get_latest_profiles(log_df: DataFrame) -> DataFrame:
    """Return the latest non-null profile for each municipality."""
    non_null_df = log_df.dropna(subset=["id_municipio", "perfil"])
    return last_per_key(
        non_null_df, ["id_municipio"], F.struct("decidido_em", "id_decisao"), ["perfil"]
    )


def reward_statistics(decisions_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the reward count, sum, mean, sum of squares and population stddev per profile and intervention."""
    reward = F.col("recompensa")
    return decisions_df.groupBy(*group_cols, "perfil", ARM_COLUMN).agg(
        F.count("*").alias("n"),
        deterministic_sum(reward).alias("soma"),
        (deterministic_sum(reward) / F.count("*")).alias("media"),
        F.sum(reward * reward).alias("soma_quadrados"),
        F.when(varies(reward), F.stddev_pop(reward)).otherwise(0.0).alias("desvio"),
    )


def pool_statistics(stats_df: DataFrame) -> DataFrame:
    """Roll up finer-grained statistics to a count and mean reward per profile and intervention."""
    return stats_df.groupBy("perfil", ARM_COLUMN).agg(
        F.sum("n").alias("n"), (deterministic_sum("soma") / F.sum("n")).alias("media")
    )


def add_untried_arms(stats_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return one row per profile and catalogue intervention, filling the statistics of untried ones with zeros."""
    stat_cols = ["n", "media", "soma_quadrados", "desvio"]
    stats_by_arm = F.map_from_entries(
        F.collect_list(F.struct(ARM_COLUMN, F.struct(*stat_cols)))
    )
    arm_stats = F.col("tried")[F.col(ARM_COLUMN)]
    return (
        stats_df.groupBy("perfil")
        .agg(stats_by_arm.alias("tried"))
        .withColumn(ARM_COLUMN, F.explode(catalogue.id_array()))
        .select(
            "perfil",
            ARM_COLUMN,
            *[F.coalesce(arm_stats[name], F.lit(0)).alias(name) for name in stat_cols],
        )
    )


def _argmax_arm(value: Column) -> Column:
    """Build an aggregate that selects the intervention with the highest value, breaking ties by lowest ID."""
    return F.min_by(ARM_COLUMN, F.struct(-value, ARM_COLUMN))


def greedy_policy(stats_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return each profile's tried intervention with the highest mean reward, along with its gain per unit cost."""
    best_arms_df = stats_df.groupBy("perfil").agg(
        F.sum("n").alias("decisoes"),
        _argmax_arm(F.col("media")).alias(ARM_COLUMN),
        round_half_even(F.max("media"), 2).alias("ganho_esperado_pp"),
    )
    cost = catalogue.cost_of(F.col(ARM_COLUMN))
    return best_arms_df.select(
        "perfil",
        "decisoes",
        ARM_COLUMN,
        catalogue.name_of(F.col(ARM_COLUMN)).alias("intervencao_recomendada"),
        "ganho_esperado_pp",
        cost.alias("custo_relativo"),
        round_half_even(F.try_divide("ganho_esperado_pp", cost), 3).alias(
            "ganho_por_unidade_de_custo"
        ),
    )


def ucb_policy(
    stats_df: DataFrame, catalogue: Catalogue, exploration_weight: float = 1.0
) -> DataFrame:
    """Select each profile's next intervention by upper confidence bound (UCB), choosing untried ones first.

    The bound is the mean reward plus `exploration_weight` times its uncertainty.
    """
    profiles_df = stats_df.groupBy("perfil").agg(
        F.sum("n").alias("total"),
        F.collect_list(F.struct(ARM_COLUMN, "n", "media", "desvio")).alias("tried"),
    )

    def ucb_sort_key(arm: Column) -> Column:
        upper_bound = arm["media"] + exploration_weight * arm["desvio"] * F.sqrt(
            2 * F.log("total") / arm["n"]
        )
        return F.struct(
            (-upper_bound).alias("descending"), arm[ARM_COLUMN].alias(ARM_COLUMN)
        )

    best_arm = F.array_min(F.transform("tried", ucb_sort_key))
    untried_arm = F.array_min(
        F.array_except(catalogue.id_array(), F.col("tried")[ARM_COLUMN])
    )
    return profiles_df.select(
        "perfil",
        "total",
        F.coalesce(untried_arm, best_arm[ARM_COLUMN]).alias(ARM_COLUMN),
        untried_arm.isNotNull().alias("nao_testada"),
        F.when(untried_arm.isNull(), -best_arm["descending"]).alias("indice"),
    )


def assign_epsilon_greedy(
    members_df: DataFrame,
    key_col: str,
    stats_df: DataFrame,
    catalogue: Catalogue,
    schedule: EpsilonSchedule = DEFAULT_EPSILON_SCHEDULE,
    seed: int = SEED,
) -> DataFrame:
    """Assign each member its profile's best intervention or, with probability epsilon, a random one."""
    stats_df = materialize(stats_df)
    decision_count = stats_df.agg(sum_or_zero("n")).first()[0]
    epsilon = max(
        schedule.floor, schedule.start * schedule.decay ** (decision_count + 1)
    )
    best_arms_df = (
        add_untried_arms(stats_df, catalogue)
        .groupBy("perfil")
        .agg(_argmax_arm(F.col("media")).alias("best"))
    )

    greedy_arm = F.coalesce("best", F.get(catalogue.id_array(), 0))
    should_explore = uniform_draw(seed, "explore", key_col) < epsilon
    random_arm = F.get(
        catalogue.id_array(),
        (uniform_draw(seed, "intervention", key_col) * len(catalogue.ids)).cast("int"),
    )
    return skew_aware_join(members_df, best_arms_df, ["perfil"]).select(
        key_col,
        "perfil",
        F.lit(epsilon).alias("epsilon"),
        greedy_arm.alias("melhor_intervencao"),
        should_explore.alias("explorou"),
        F.when(should_explore, random_arm).otherwise(greedy_arm).alias(ARM_COLUMN),
    )


def assign_thompson(
    members_df: DataFrame,
    key_col: str,
    stats_df: DataFrame,
    catalogue: Catalogue,
    seed: int = SEED,
) -> DataFrame:
    """Assign each member the intervention with the highest reward sampled from its posterior (Thompson sampling)."""
    posterior_entry = F.struct(ARM_COLUMN, F.struct("n", "media"))
    posteriors_df = stats_df.groupBy("perfil").agg(
        F.map_from_entries(F.collect_list(posterior_entry)).alias("beliefs")
    )

    def sample_posterior(arm: Column) -> Column:
        n, mean = (
            F.coalesce(F.col("beliefs")[arm][name], F.lit(0)) for name in ("n", "media")
        )
        return mean + PRIOR_STDDEV / F.sqrt(1 + n) * normal_draw(
            seed, "belief", key_col, arm
        )

    best_index = F.array_position("amostras", F.array_max("amostras")).cast("int") - 1
    return (
        skew_aware_join(members_df, posteriors_df, ["perfil"])
        .select(
            key_col,
            "perfil",
            F.transform(catalogue.id_array(), sample_posterior).alias("amostras"),
        )
        .withColumn(ARM_COLUMN, F.get(catalogue.id_array(), best_index))
    )


def _compute_regrets(stats_df: DataFrame) -> DataFrame:
    """Compute each tried intervention's regret relative to its profile's best one, and flag the best as `hit`."""
    profiles_df = stats_df.groupBy("perfil").agg(
        _argmax_arm(F.col("media")).alias("best"),
        F.max("media").alias("best_gain"),
        F.collect_list(F.struct(ARM_COLUMN, "media")).alias("tried"),
    )
    return profiles_df.select("*", F.inline("tried")).select(
        "perfil",
        ARM_COLUMN,
        (F.col("best_gain") - F.col("media")).alias("regret"),
        (F.col(ARM_COLUMN) == F.col("best")).alias("hit"),
    )


def compare_agents(decisions_df: DataFrame) -> DataFrame:
    """Compute each agent's regret, gain and hit rate, and flag the agent with the lowest regret per decision."""
    agent_stats_df = materialize(reward_statistics(decisions_df, "agente"))
    profile_metrics_df = (
        agent_stats_df.join(
            _compute_regrets(pool_statistics(agent_stats_df)), ["perfil", ARM_COLUMN]
        )
        .groupBy("agente", "perfil")
        .agg(
            F.sum("n").alias("decisions"),
            deterministic_sum(F.col("n") * F.col("regret")).alias("forgone"),
            F.sum("soma").alias("gain"),
            sum_or_zero(F.when(F.col("hit"), F.col("n"))).alias("hits"),
            F.min_by("hit", F.struct(-F.col("media"), ARM_COLUMN)).alias("learned"),
        )
    )
    agent_metrics_df = materialize(
        profile_metrics_df.groupBy("agente").agg(
            F.sum("decisions").alias("rodadas"),
            deterministic_sum("forgone").alias("regret_final"),
            F.sum("gain").alias("ganho_total_pp"),
            (F.sum("hits") / F.sum("decisions")).alias("taxa_acerto_final"),
            F.count("*").alias("perfis"),
            F.count_if("learned").alias("politica_correta"),
        )
    )
    best_agent = agent_metrics_df.agg(
        F.min_by("agente", F.struct(F.col("regret_final") / F.col("rodadas"), "agente"))
    ).first()[0]
    return agent_metrics_df.withColumn(
        "escolhido", F.col("agente") == F.lit(best_agent)
    )


def cumulative_agent_metrics(
    decisions_df: DataFrame, report_interval: int = 25
) -> DataFrame:
    """Compute each agent's cumulative regret, gain and hit rate, reported every `report_interval` decisions."""
    decisions_df = materialize(decisions_df)
    regrets_df = skew_aware_join(
        decisions_df,
        _compute_regrets(reward_statistics(decisions_df)),
        ["perfil", ARM_COLUMN],
        "inner",
    )
    increments = {
        "made": F.lit(1),
        "regret_acumulado": F.col("regret"),
        "ganho_acumulado": F.col("recompensa"),
        "hits": as_flag(F.col("hit")),
    }
    return (
        with_running_totals(
            regrets_df.drop("perfil", ARM_COLUMN),
            ["agente"],
            ["decidido_em", "id_decisao"],
            increments,
        )
        .selectExpr(
            "agente",
            "made - 1 AS rodada",
            "regret_acumulado",
            "ganho_acumulado",
            "hits / made AS taxa_acerto",
        )
        .filter(F.col("rodada") % report_interval == 0)
    )

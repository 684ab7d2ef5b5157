"""Multi-armed bandit jobs over the decision log: reward statistics, policies, assignments and agent performance."""

from pyspark.sql import DataFrame, SparkSession

from letterlake.operators import bandits
from letterlake.operators.bandits import (
    DEFAULT_EPSILON_SCHEDULE,
    Catalogue,
    EpsilonSchedule,
)
from letterlake.sources.workspace import Workspace


def compute_logged_reward_stats(workspace: Workspace) -> tuple[DataFrame, Catalogue]:
    """Return reward statistics per profile and tried intervention over the full log, along with the catalogue."""
    catalogue = Catalogue.of(workspace.source("intervencoes"))
    return (
        bandits.reward_statistics(
            bandits.filter_valid_decisions(workspace.source("decisoes"), catalogue)
        ),
        catalogue,
    )


def _load_valid_decisions(workspace: Workspace, *extra_cols: str) -> DataFrame:
    return bandits.filter_valid_decisions(
        workspace.source("decisoes"),
        Catalogue.of(workspace.source("intervencoes")),
        *extra_cols
    )


def arm_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the reward count, mean and dispersion for every profile and intervention, including untried arms."""
    return bandits.add_untried_arms(
        *compute_logged_reward_stats(Workspace.open(spark, source_dir))
    )


def intervention_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the greedy policy: the recommended intervention per profile and its expected gain per unit cost."""
    workspace = Workspace.open(spark, source_dir)
    return workspace.publish(
        "intervention_policy",
        bandits.greedy_policy(*compute_logged_reward_stats(workspace)),
    )


def ucb_next_arm(
    spark: SparkSession, source_dir: str, optimism: float = 1.0
) -> DataFrame:
    """Select the next intervention for each profile by upper confidence bound (UCB), favouring uncertain arms."""
    return bandits.ucb_policy(
        *compute_logged_reward_stats(Workspace.open(spark, source_dir)), optimism
    )


def epsilon_greedy_assignment(
    spark: SparkSession,
    source_dir: str,
    exploration: EpsilonSchedule = DEFAULT_EPSILON_SCHEDULE,
) -> DataFrame:
    """Assign each municipality its profile's best intervention, or a random one with probability epsilon."""
    workspace = Workspace.open(spark, source_dir)
    latest_profiles = bandits.get_latest_profiles(workspace.source("decisoes"))
    return bandits.assign_epsilon_greedy(
        latest_profiles,
        "id_municipio",
        *compute_logged_reward_stats(workspace),
        exploration
    )


def thompson_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each municipality's next intervention by Thompson sampling from each arm's reward posterior."""
    workspace = Workspace.open(spark, source_dir)
    latest_profiles = bandits.get_latest_profiles(workspace.source("decisoes"))
    return bandits.assign_thompson(
        latest_profiles, "id_municipio", *compute_logged_reward_stats(workspace)
    )


def agent_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the logged agents by regret, total gain and hit rate, and flag the best one."""
    workspace = Workspace.open(spark, source_dir)
    return workspace.publish(
        "agent_comparison",
        bandits.compare_agents(_load_valid_decisions(workspace, "agente")),
    )


def regret_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish each agent's cumulative regret, gain and hit rate at every 25th decision."""
    workspace = Workspace.open(spark, source_dir)
    return workspace.publish(
        "regret_history",
        bandits.cumulative_agent_metrics(
            _load_valid_decisions(workspace, "agente", "decidido_em")
        ),
    )

"""Every stage from the raw sources to the budget allocation, ending in the executive summary."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlake.functions.aggregates import sum_or_zero
from letterlake.learning.attribution import Attribution
from letterlake.operators.bounded import create_small_frame
from letterlake.operators.profiling import class_distribution
from letterlake.operators.risk import AT_RISK, RISK_BANDS
from letterlake.operators.splitting import holdout_rows
from letterlake.plans import charts
from letterlake.plans.base_table.jobs import stored_base_table
from letterlake.plans.base_table.predictors import (
    PREDICTOR_DESCRIPTIONS,
    KEY_COL,
    LABEL_COL,
)
from letterlake.plans.context.jobs import stored_context
from letterlake.plans.exploration import jobs as exploration
from letterlake.plans.interventions import budget, policy
from letterlake.plans.lake.entities import ENTITIES
from letterlake.plans.lake.jobs import build_inventory
from letterlake.plans.lake.layers import STATE_EVOLUTION, Lake
from letterlake.plans.modelling.calibration import publish_risk_ranking
from letterlake.plans.modelling.explanation import publish_importance
from letterlake.plans.modelling.selection import SEARCH_DRAWS
from letterlake.plans.modelling.training import train
from letterlake.plans.preparation.jobs import load_split_table
from letterlake.plans.projection import pace, series
from letterlake.plans.segmentation import findings
from letterlake.plans.segmentation.clustering import load_segments
from letterlake.session import run_concurrently
from letterlake.settings import BUDGET, LITERACY_THRESHOLD
from letterlake.sources.schemas import as_ddl
from letterlake.sources.workspace import Workspace

Job = Callable[[SparkSession, str], DataFrame]

STAGES = ("data", "model", "segmentation", "projection", "allocation")
QUICK_SEARCH_TRIALS = 8

EXPLORATORY_REPORTS = (
    exploration.null_profile,
    exploration.summary_statistics,
    exploration.rate_histogram,
    exploration.region_box_statistics,
    exploration.correlation_matrix,
    exploration.rate_scatter_density,
    exploration.year_over_year_persistence,
)
CLUSTER_REPORTS = (
    findings.cluster_outcomes,
    findings.cluster_region_crosstab,
    findings.atypical_municipalities,
    findings.component_map,
    findings.cluster_intervention_policy,
)
PROJECTION_REPORTS = (
    series.national_series,
    series.national_projection,
    pace.pace_distribution,
    pace.priority_list,
)

# The headline figures, picked by name from the sections of the summary.
SUMMARY_COLUMNS = {
    "municipios_analisados": "bigint",
    "corte_do_alvo": "double",
    "proporcao_alfabetizados": "double",
    "algoritmo": "string",
    "roc_auc_teste": "double",
    "limiar_otimo": "double",
    "top_5_variaveis": "array<string>",
    "municipios_em_risco": "bigint",
    "segmentos": "int",
    "atingem_meta_2030": "bigint",
    "em_retrocesso": "bigint",
    "melhor_agente": "string",
    "municipios_atendidos": "bigint",
    "custo_utilizado": "double",
}


def _run_and_publish_jobs(
    workspace: Workspace, jobs: Sequence[Job]
) -> dict[Job, DataFrame]:
    """Run the jobs side by side, and write each result as the report of its name."""

    def publish(job: Job) -> DataFrame:
        return workspace.publish(
            job.__name__, job(workspace.spark, workspace.source_dir)
        )

    return dict(
        zip(
            jobs,
            run_concurrently(workspace.spark, [partial(publish, job) for job in jobs]),
            strict=True,
        )
    )


def _publish_charts(workspace: Workspace, tables: Mapping[str, DataFrame]) -> None:
    writes = [
        partial(workspace.publish, f"charts/{name}", table)
        for name, table in tables.items()
    ]
    run_concurrently(workspace.spark, writes)


def _run_data_stage(workspace: Workspace) -> dict:
    lake = Lake(workspace)
    loads = [
        partial(lake.for_each, lake.bronze, ENTITIES, force=True),
        partial(stored_context, workspace, force=True),
    ]
    run_concurrently(workspace.spark, loads)

    def finish_lake() -> None:
        lake.build()
        workspace.publish("lake_build", build_inventory(lake))

    table, _ = run_concurrently(
        workspace.spark,
        [partial(stored_base_table, workspace, force=True), finish_lake],
    )
    size, literate = workspace.read(table).agg(F.count("*"), F.avg(LABEL_COL)).first()
    return {
        "municipios_analisados": size,
        "corte_do_alvo": LITERACY_THRESHOLD,
        "proporcao_alfabetizados": literate,
    }


def _run_model_stage(workspace: Workspace, draws: int) -> tuple[dict, DataFrame]:
    """Returns the summary's section and the risk ranking."""
    run = train(workspace, draws)

    def attribute() -> DataFrame:
        explained = Attribution.of(
            run.plain, holdout_rows(load_split_table(workspace)), KEY_COL
        )
        return workspace.publish(
            "attribution_ranking", explained.ranking(PREDICTOR_DESCRIPTIONS)
        )

    reports = [
        partial(publish, workspace, run.calibrated)
        for publish in (publish_importance, publish_risk_ranking)
    ]
    importance, ranking, attributions = run_concurrently(
        workspace.spark, [*reports, attribute]
    )
    tables = {
        "permutation_importance": charts.importance_bars(importance, "queda_roc_auc"),
        "attributions": charts.importance_bars(
            attributions, "contribuicao_media_absoluta"
        ),
        "highest_risks": charts.highest_risks(ranking),
        "risk_bands": class_distribution(
            ranking, [], "faixa_de_risco", list(RISK_BANDS.values()), count="municipios"
        ),
    }
    _publish_charts(workspace, tables)
    metrics = run.calibrated.notes
    section = {
        "algoritmo": metrics["modelo_escolhido"],
        **{
            f"{name}_teste": metrics["teste_calibrado"][name]
            for name in ("roc_auc", "f1", "brier")
        },
        "limiar_otimo": run.calibrated.threshold,
        "correlacao_com_taxa": metrics["correlacao_com_taxa"]["correlacao_pearson"],
        "top_5_variaveis": [
            row.variavel for row in importance.orderBy("posicao").take(5)
        ],
        "municipios_em_risco": ranking.filter(
            F.col("classificacao") == AT_RISK
        ).count(),
    }
    return section, ranking


def _run_segmentation_stage(workspace: Workspace) -> dict:
    load_segments(workspace, force=True)
    outcomes = _run_and_publish_jobs(workspace, CLUSTER_REPORTS)[
        findings.cluster_outcomes
    ]
    described = [row.asDict() for row in sorted(outcomes.collect())]
    return {"segmentos": len(described), "perfis": described}


def _run_projection_stage(workspace: Workspace) -> dict:
    reports = _run_and_publish_jobs(workspace, PROJECTION_REPORTS)
    observed = reports[series.national_series]
    projected = reports[series.national_projection]
    tables = {
        "national_outlook": charts.national_outlook(observed, projected),
        "lagging_states": charts.lagging_states(
            pace.projection_state_summary(workspace.spark, workspace.source_dir)
        ),
        "state_evolution": charts.state_evolution(
            Lake(workspace).read_gold(STATE_EVOLUTION, allow_empty=True)
        ),
    }
    _publish_charts(workspace, tables)
    totals = pace.municipal_projection(workspace.spark, workspace.source_dir).agg(
        sum_or_zero("atinge_meta_2030").alias("atingem_meta_2030"),
        F.avg("atinge_meta_2030").alias("proporcao"),
        F.count_if(F.col(pace.PACE_CLASS_COL) == pace.FALLING).alias("em_retrocesso"),
    )
    return totals.first().asDict()


def _run_allocation_stage(workspace: Workspace, probabilities: DataFrame) -> dict:
    allocate = partial(
        budget.publish_allocation,
        workspace,
        probabilities.select(KEY_COL, budget.PROBABILITY),
        BUDGET,
    )
    jobs = (policy.agent_comparison, policy.intervention_policy, policy.regret_history)
    reports = [partial(job, workspace.spark, workspace.source_dir) for job in jobs]
    (_, totals), agents, *_ = run_concurrently(workspace.spark, [allocate, *reports])
    best = agents.filter("escolhido").first()
    return {"melhor_agente": best.agente if best else None, **totals}


def run_stages(
    workspace: Workspace, stage: str | None = None, quick: bool = False
) -> dict[str, dict]:
    """Run all stages or the named one, write their reports, and return the summary's sections by stage.

    The data stage always runs first, so that no result rests on an outdated table. Stages that do not
    need each other run side by side.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; choose one of {', '.join(STAGES)}")
    wanted = STAGES if stage is None else (stage,)
    sections = {"data": _run_data_stage(workspace)}

    def model_then_allocation() -> None:
        probabilities = budget.rates_as_probabilities(workspace)
        if "model" in wanted:
            sections["model"], probabilities = _run_model_stage(
                workspace, QUICK_SEARCH_TRIALS if quick else SEARCH_DRAWS
            )
        if "allocation" in wanted:
            sections["allocation"] = _run_allocation_stage(workspace, probabilities)

    def other_stages() -> None:
        if "data" in wanted:
            _run_and_publish_jobs(workspace, EXPLORATORY_REPORTS)
        if "projection" in wanted:
            sections["projection"] = _run_projection_stage(workspace)
        if "segmentation" in wanted:
            sections["segmentation"] = _run_segmentation_stage(workspace)

    run_concurrently(workspace.spark, [model_then_allocation, other_stages])
    summary = {name: sections[name] for name in STAGES if name in sections}
    workspace.publish_json(
        "executive_summary", {"gerado_em": workspace.run_time.isoformat(), **summary}
    )
    return summary


def full_run_summary(
    spark: SparkSession, source_dir: str, stage: str | None = None, quick: bool = False
) -> DataFrame:
    """Run the stages and return the headline figures as one row; those of a stage that did not run are null."""
    sections = run_stages(Workspace.open(spark, source_dir), stage, quick)
    figures = {
        name: value for section in sections.values() for name, value in section.items()
    }
    return create_small_frame(
        spark,
        [[figures.get(name) for name in SUMMARY_COLUMNS]],
        as_ddl(SUMMARY_COLUMNS),
    )

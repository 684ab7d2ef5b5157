"""Check that base table stages have few sorts and hash aggregates, since each one adds to a task's memory usage."""

from letterlake.plans.base_table import jobs
from letterlake.sources.scratch import materialize
from tests.helpers import result, collect_sorted


def buffers(node) -> tuple[int, int]:
    """Return the sort and hash aggregate count of the stage ending at this node, and the maximum of any stage so far."""
    child_counts = [
        buffers(node.children().apply(i)) for i in range(node.children().size())
    ]
    upstream_count = (
        0
        if node.nodeName().endswith("Exchange")
        else sum(count for count, _ in child_counts)
    )
    stage_count = upstream_count + (node.nodeName() in ("Sort", "HashAggregate"))
    return stage_count, max(
        [stage_count, *[max_count for _, max_count in child_counts]]
    )


def test_labels_and_history_are_materialized_before_join(
    sources, configure, monkeypatch
):
    rows = [result(year=2023, rate=50.0), result(year=2024, rate=70.0)]
    plans = []
    sources.write("indicador_municipio", rows)
    sources.write("meta_municipio", rows)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().initialPlan())
        return materialize(df)

    monkeypatch.setattr(jobs, "materialize", materialize_spy)
    assert collect_sorted(
        sources.run(jobs.analytical_base_table), "taxa_alf_2023", "taxa_alvo"
    ) == [(50.0, 70.0)]
    assert max(buffers(plan)[1] for plan in plans) <= 4

"""Join tool calls to their results, sort them in dependency order and serialise each conversation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlake.llm.chat.arguments import parse_json, schema_violations
from letterlake.llm.columns import let, named
from letterlake.operators.joins import skew_aware_join, salted_lookup_join
from letterlake.operators.ordering import with_row_number
from letterlake.sources.scratch import materialize

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MAX_PART_MESSAGES = 1_000

CALL_KEY = ["conversation", "call_id"]


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    key: str = "conv_id",
    text: str = "text",
    max_part_messages: int = MAX_PART_MESSAGES,
) -> DataFrame:
    """Return one row per conversation with its key, `part`, `transcript`, `n_messages`, `n_calls`, `issues` and `valid`.

    Each message has the key column, `turn`, `role`, the text column, and optionally `tool_calls` (see `TOOL_CALLS_TYPE`)
    or, for a tool result, `tool_call_id`. Other columns are ignored. `tools` maps each tool name to the JSON Schema of
    its arguments.

    The transcript is `{"messages":[...]}` with sorted keys and no extra whitespace, including inside arguments. Each
    result directly follows the message containing its call, wherever it was logged. A message whose calls depend on
    each other is split so that each call comes after the results it depends on.

    Invalid records are reported, never dropped. `issues` lists the turn, call and problem: unknown_tool, invalid_json, a
    schema violation, missing_id, duplicate_id, no_result, dependency_cycle, unmet_dependency (on a call that was not
    made earlier), orphan_result or duplicate_result. Orphan and duplicate results keep their logged position.

    Identical rows are deduplicated. Null turns sort last, and ties are broken by a hash of the message. Null roles and
    texts are omitted from the JSON, and rows with a null key form one conversation. A conversation with more than
    `max_part_messages` messages is split into numbered parts, so no task holds an unbounded conversation in memory.
    Empty and very long texts are preserved, and an empty input produces no rows.
    """
    log_df = _assign_parts(_normalize_messages(messages, key, text), max_part_messages)
    links_df = _join_calls_and_results(log_df)
    entries_df = (
        _message_entries(log_df, tools)
        .unionByName(_result_entries(log_df, links_df))
        .unionByName(_link_issues(log_df, links_df))
    )

    parts_df = entries_df.groupBy("conversation", "part").agg(
        F.sort_array(F.collect_set("entry")).alias("entries")
    )
    json_messages = F.array_compact("entries.json")
    issues = F.sort_array(F.flatten("entries.issues"))
    return parts_df.select(
        F.col("conversation.key").alias(key),
        "part",
        F.concat(
            F.lit('{"messages":['), F.array_join(json_messages, ","), F.lit("]}")
        ).alias("transcript"),
        F.size(json_messages).alias("n_messages"),
        F.aggregate(
            "entries.calls", F.lit(0), lambda acc, num_calls: acc + num_calls
        ).alias("n_calls"),
        issues.alias("issues"),
        (F.size(issues) == 0).alias("valid"),
    )


def _normalize_messages(messages: DataFrame, key: str, text: str) -> DataFrame:
    """Project messages onto a fixed schema. `logged` is a message's identifier and sort key within its conversation."""
    input_columns = {name.lower() for name in messages.columns}
    optional_columns = {
        name: F.col(name) if name in input_columns else F.lit(None)
        for name in ("tool_calls", "tool_call_id")
    }
    log_df = messages.select(
        F.struct(named(key).alias("key")).alias("conversation"),
        F.col("turn").cast("bigint"),
        F.col("role").cast("string"),
        named(text).cast("string").alias("content"),
        F.coalesce(
            F.array_compact(optional_columns["tool_calls"].cast(TOOL_CALLS_TYPE)),
            F.array(),
        ).alias("calls"),
        optional_columns["tool_call_id"].cast("string").alias("answers"),
    )
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    fields = ["role", "content", "answers", "calls"]
    message_hash = F.xxhash64(*fields, *map(F.isnull, fields)).alias("mark")
    return log_df.withColumn(
        "logged", F.struct(F.isnull("turn").alias("unnumbered"), "turn", message_hash)
    )


def _assign_parts(log_df: DataFrame, max_messages: int) -> DataFrame:
    """Add the `part` column. Row numbers are computed only for the few conversations that exceed `max_messages`."""
    oversized_df = materialize(
        log_df.groupBy("conversation").count().filter(F.col("count") > max_messages)
    )
    if oversized_df.isEmpty():
        return log_df.withColumn("part", F.lit(0))
    joined_df = skew_aware_join(log_df, oversized_df, ["conversation"])
    numbered_df = with_row_number(
        joined_df.filter("count IS NOT NULL").distinct(),
        ["conversation"],
        ["logged"],
        "number",
    )
    combined_df = numbered_df.unionByName(
        joined_df.filter("count IS NULL").withColumn("number", F.lit(1))
    )
    return combined_df.select(
        *log_df.columns,
        F.floor((F.col("number") - 1) / max_messages).cast("int").alias("part"),
    )


def _topological_layers(calls: Column) -> Column:
    """Assign each of a message's calls to the first layer after all its dependencies, using Kahn's algorithm.

    Calls in or downstream of a cycle are never unblocked. They form a final layer whose index is the number of calls.
    """
    unassigned = F.size(calls)

    def assign_next_layer(layers: Column, layer: Column) -> Column:
        def assign_ready_calls(pending: Column) -> Column:
            def assign_call(call: Column, call_layer: Column) -> Column:
                blocked = F.arrays_overlap(call["depends_on"], pending)
                return F.when(
                    (call_layer < unassigned) | blocked, call_layer
                ).otherwise(layer)

            return F.zip_with(calls, layers, assign_call)

        can_advance = (layer == 0) | F.array_contains(layers, layer - 1)
        pending_ids = F.filter(calls["id"], lambda _, i: layers[i] == unassigned)
        return F.when(can_advance, let(pending_ids, assign_ready_calls)).otherwise(
            layers
        )

    return F.aggregate(
        F.transform(calls, lambda _, i: i),
        F.array_repeat(unassigned, unassigned),
        assign_next_layer,
    )


def _place(layer: Column, slot: Column) -> Column:
    """Build an entry's sort key in the transcript. Slot 0 of a layer is its message, followed by its results in order."""
    return F.struct("part", "logged", layer.alias("wave"), slot.alias("slot"))


def _explode_calls(log_df: DataFrame) -> DataFrame:
    """Return one row per call, with the sort key of its result in `place`."""
    exploded_calls = F.posexplode(
        F.arrays_zip("calls", _topological_layers(F.col("calls")).alias("wave"))
    )
    return log_df.select("conversation", "part", "logged", exploded_calls).select(
        "conversation",
        "logged.turn",
        F.col("col.calls.id").alias("call_id"),
        "col.calls.depends_on",
        _place(F.col("col.wave"), F.col("pos") + 1).alias("place"),
    )


def _join_calls_and_results(log_df: DataFrame) -> DataFrame:
    """Hash join calls and results to find where each call ID is first `called` and first `answered`.

    Both sides are first aggregated to one row per call ID, so a reused ID cannot cause join fan-out.
    """
    grouped_calls = _explode_calls(log_df).dropna(subset="call_id").groupBy(*CALL_KEY)
    grouped_results = log_df.dropna(subset="answers").groupBy(
        "conversation", F.col("answers").alias("call_id")
    )
    calls_df = grouped_calls.agg(
        F.min("place").alias("called"), F.count("*").alias("n_called")
    )
    results_df = grouped_results.agg(
        F.min("logged").alias("answered"), F.count("*").alias("n_answered")
    )
    joined_df = calls_df.join(results_df.hint("shuffle_hash"), CALL_KEY, "full").fillna(
        0, ["n_called", "n_answered"]
    )
    return materialize(
        joined_df.selectExpr(
            *CALL_KEY, "called", "answered", "n_called + n_answered AS uses"
        )
    )


def _entries(
    df: DataFrame, sort_key: Column, message: Column, num_calls: Column, issues: Column
) -> DataFrame:
    entry = F.struct(
        sort_key.alias("place"),
        message.alias("json"),
        num_calls.alias("calls"),
        issues.alias("issues"),
    )
    return df.select(
        "conversation", sort_key["part"].alias("part"), entry.alias("entry")
    )


def _to_sorted_json(**fields: Column) -> Column:
    return F.to_json(
        F.struct(*[fields[name].alias(name) for name in sorted(fields)]),
        {"ignoreNullFields": "true"},
    )


def _build_issues(call_id: Column, problems: Column) -> Column:
    return F.transform(
        F.array_compact(problems),
        lambda problem: F.struct(
            "turn", call_id.alias("call_id"), problem.alias("problem")
        ),
    )


def _message_entries(log_df: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Build one entry per message and call layer, excluding result-only messages. The first layer keeps the text."""

    def validate_call(call: Column) -> Column:
        def attach_issues(arguments: Column) -> Column:
            argument_problems = F.when(
                arguments.isNull(), F.array(F.lit("invalid_json"))
            )
            for name, schema in tools.items():
                argument_problems = argument_problems.when(
                    call["name"] == name, schema_violations(arguments, schema)
                )
            call_problems = F.array(
                F.when(call["id"].isNull(), "missing_id"),
                F.when(F.col("wave") == F.size("calls"), "dependency_cycle"),
            )
            # Arguments that are not valid JSON are kept as a string.
            output_arguments = F.coalesce(
                arguments, call["arguments"].cast("variant")
            ).alias("arguments")
            all_problems = F.concat(
                argument_problems.otherwise(F.array(F.lit("unknown_tool"))),
                call_problems,
            )
            return F.struct(
                F.struct(
                    output_arguments, call["id"].alias("id"), call["name"].alias("name")
                ).alias("call"),
                _build_issues(call["id"], all_problems).alias("issues"),
            )

        return let(parse_json(call["arguments"]), attach_issues)

    messages_df = log_df.filter("answers IS NULL OR size(calls) > 0").withColumn(
        "waves", _topological_layers(F.col("calls"))
    )
    exploded_df = messages_df.select(
        "*", F.explode_outer(F.array_distinct("waves")).alias("wave")
    )
    layer = F.col("wave")
    validated_df = exploded_df.withColumn(
        "own",
        F.transform(
            F.filter("calls", lambda _, i: F.col("waves")[i] == layer), validate_call
        ),
    )
    message = _to_sorted_json(
        role=F.col("role"),
        content=F.when(
            F.isnull("answers") & layer.eqNullSafe(F.array_min("waves")),
            F.col("content"),
        ),
        tool_calls=F.when(layer.isNotNull(), F.col("own.call")),
    )
    return _entries(
        validated_df,
        _place(layer, F.lit(0)),
        message,
        F.size("own"),
        F.flatten("own.issues"),
    )


def _result_entries(log_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Build one entry per tool result. The first result for each call is moved to follow that call."""
    results_df = (
        log_df.dropna(subset="answers")
        .select("*", F.col("answers").alias("call_id"))
        .drop("calls", "answers")
    )
    joined_df = salted_lookup_join(results_df, links_df, CALL_KEY, "uses")
    problem = F.when(F.isnull("called"), "orphan_result").when(
        F.col("answered") != F.col("logged"), "duplicate_result"
    )
    sort_key = F.when(problem.isNull(), F.col("called")).otherwise(
        _place(F.lit(-1), F.lit(0))
    )
    message = _to_sorted_json(
        role=F.col("role"), content=F.col("content"), tool_call_id=F.col("call_id")
    )
    return _entries(
        joined_df,
        sort_key,
        message,
        F.lit(0),
        _build_issues(F.col("call_id"), F.array(problem)),
    )


def _link_issues(log_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Build issue-only entries for calls with a duplicate ID, no result or an unmet dependency."""
    referenced_ids = F.posexplode(
        F.concat(F.array("call_id"), F.coalesce("depends_on", F.array()))
    ).alias("nth", "call_id")
    references_df = _explode_calls(log_df).select(
        "conversation",
        "turn",
        "place",
        F.col("call_id").alias("caller"),
        referenced_ids,
    )
    joined_df = salted_lookup_join(
        references_df.dropna(subset="call_id"), links_df, CALL_KEY, "uses"
    )

    call_problem = F.when(F.col("called") != F.col("place"), "duplicate_id").when(
        F.isnull("answered"), "no_result"
    )
    dependency_problem = F.when(
        F.isnull("called") | (F.col("called.logged") > F.col("place.logged")),
        "unmet_dependency",
    )
    invalid_df = joined_df.withColumn(
        "problem", F.when(F.col("nth") == 0, call_problem).otherwise(dependency_problem)
    ).dropna(subset="problem")
    null_message = F.lit(None).cast("string")
    return _entries(
        invalid_df,
        F.col("place"),
        null_message,
        F.lit(0),
        _build_issues(F.col("caller"), F.array("problem")),
    )

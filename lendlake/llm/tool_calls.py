"""Convert chat logs with tool calls to canonical JSON using only DataFrame operations.

A log has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``. A call also has a
``call_id``, the ``tool`` and its ``arguments`` as JSON, in which ``{"$ref": "<call_id>"}`` refers
to the result of another call. A result has the role ``tool`` and the ``call_id`` of its call.

Logs arrive out of order, so calls and results are joined by call id and then sorted
topologically: a result directly follows its call, and a call follows the results it depends on.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.call_order import CALL_KEY, compute_earliest_slots
from lendlake.llm.corpus import to_valid_text
from lendlake.llm.json_schema import MAX_DEPTH, find_schema_errors
from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import materialize
from lendlake.operators.running import with_row_number

MESSAGES_PER_PART = 256
ROLES = ("system", "user", "assistant", "tool")
_REFERENCE_PATTERN = r'\{"\$ref":"([^"\\]*+)"\}'


def format_messages(
    log: DataFrame, tools: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return ``conv_id``, 1-based ``position``, the canonical JSON ``message`` and its ``faults``.

    ``tools`` holds each tool's ``name`` and the JSON Schema of its ``parameters``; for duplicate
    names, the lexicographically greatest schema is used. Canonical JSON has sorted keys and no
    whitespace. Messages with validation errors are kept so the caller can decide what to train on.

    Exact duplicate rows are dropped. Ties in ``turn`` are broken by role and then by content, and
    null turns sort last. Null text is treated as empty, long text is not truncated, and a null role
    is a validation error. Rows without a ``conv_id`` are dropped. A log without the three tool call
    columns is treated as a plain chat. Other columns are ignored; an empty log returns no rows.
    """
    messages = _normalise_log(log)
    calls = materialize(_join_calls_to_results(messages))
    dependencies = _call_dependencies(messages, calls)
    schedule = materialize(_schedule_calls(calls, dependencies))
    schemas = tools.groupBy(F.col("name").alias("tool")).agg(
        F.coalesce(F.max("parameters"), F.lit("{}")).alias("schema")
    )

    uses_tool = _is_call() | _is_result()
    enriched = lookup_join(
        messages.filter(uses_tool), materialize(schemas), "tool", "left"
    )
    keys = messages.filter(uses_tool).select(CALL_KEY)
    enriched = lookup_join(
        enriched, schedule.hint("shuffle_hash"), CALL_KEY, "left", keys_from=keys
    )
    formatted = enriched.unionByName(
        messages.filter(~uses_tool), allowMissingColumns=True
    ).select(
        "conv_id",
        _sort_key().alias("sort_key"),
        _canonical_json().alias("message"),
        _validation_errors(max_depth).alias("faults"),
    )
    formatted = materialize(formatted.distinct())
    numbered = with_row_number(
        formatted, "position", ["sort_key", "message"], ["conv_id"]
    )
    return numbered.select("conv_id", "position", "message", "faults")


def format_conversations(
    log: DataFrame, tools: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Aggregate the output of ``format_messages`` into one ``json`` document per conversation.

    Conversations longer than ``messages_per_part`` are split into rows with a 0-based ``part``, so
    they are never collected in full. Each row has its ``n_messages`` and distinct ``faults``.
    """
    part = F.floor((F.col("position") - 1) / messages_per_part).alias("part")
    ordered = F.sort_array(F.collect_list(F.struct("position", "message", "faults")))
    parts = (
        format_messages(log, tools).groupBy("conv_id", part).agg(ordered.alias("all"))
    )
    document = F.concat(
        F.lit('{"messages":['), F.array_join("all.message", ","), F.lit("]}")
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("all").cast("long").alias("n_messages"),
        F.sort_array(F.array_distinct(F.flatten("all.faults"))).alias("faults"),
        document.alias("json"),
    )


def _normalise_log(log: DataFrame) -> DataFrame:
    def optional_column(name: str) -> Column:
        return (
            (F.col(name) if name in log.columns else F.lit(None))
            .cast("string")
            .alias(name)
        )

    return log.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias("turn"),
        F.lower(F.trim("role")).alias("role"),
        to_valid_text(),
        *map(optional_column, ("call_id", "tool", "arguments")),
    )


def _is_result() -> Column:
    return F.equal_null("role", F.lit("tool"))


def _is_call() -> Column:
    return ~_is_result() & (F.col("tool").isNotNull() | F.col("call_id").isNotNull())


def _parse_arguments() -> Column:
    """Parse call arguments as a variant, which sorts its keys. Invalid JSON yields null."""
    return F.try_parse_json(F.coalesce("arguments", F.lit("{}")))


def _join_calls_to_results(messages: DataFrame) -> DataFrame:
    """Left join calls to their results, returning one row per call key.

    Both sides are aggregated first, so a reused call id cannot cause join fan-out.
    """
    with_call_id = messages.filter(F.col("call_id").isNotNull())
    content_hash = F.xxhash64("turn", "text", "tool", "arguments")
    is_reused = F.min(content_hash) != F.max(content_hash)
    calls = with_call_id.filter(_is_call()).groupBy(CALL_KEY)
    results = (
        with_call_id.filter(_is_result())
        .groupBy(CALL_KEY)
        .agg(is_reused.alias("many_results"))
    )
    return calls.agg(F.min("turn").alias("turn"), is_reused.alias("many_calls")).join(
        results.hint("shuffle_hash"), CALL_KEY, "left"
    )


def _call_dependencies(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Return one row per call and dependency (``needed``), with its ``needed_turn`` if found."""
    references = F.regexp_extract_all(
        F.to_json(_parse_arguments()), F.lit(_REFERENCE_PATTERN)
    )
    call_rows = messages.filter(_is_call() & F.col("call_id").isNotNull())
    edges = materialize(
        call_rows.select(*CALL_KEY, F.explode(references).alias("needed")).distinct()
    )
    targets = calls.selectExpr("conv_id", "call_id AS needed", "turn AS needed_turn")
    return materialize(lookup_join(edges, targets, ["conv_id", "needed"], "left"))


def _schedule_calls(calls: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Assign each call the earliest ``slot`` after its dependencies; cyclic calls are not moved."""
    is_unknown = F.col("needed_turn").isNull()
    unknown = dependencies.groupBy(CALL_KEY).agg(
        F.bool_or(is_unknown).alias("needs_unknown")
    )
    edges = materialize(
        lookup_join(
            dependencies.filter(~is_unknown), calls.select(*CALL_KEY, "turn"), CALL_KEY
        )
    )
    turn = F.coalesce("slot.turn", "turn")
    depth = F.coalesce("slot.depth", F.lit(0))
    slot = F.struct(turn.alias("turn"), depth.alias("depth"))
    scheduled = calls.join(unknown, CALL_KEY, "left").join(
        compute_earliest_slots(edges), CALL_KEY, "left"
    )
    return scheduled.withColumns(
        {"in_cycle": F.col("slot.in_cycle"), "slot": slot}
    ).drop("turn")


def _sort_key() -> Column:
    """Order each turn: plain messages, then each call with its results, then deferred calls."""
    is_scheduled = F.col("slot").isNotNull()
    role_rank = F.array_position(F.lit(list(ROLES)), F.col("role"))
    return F.struct(
        F.coalesce("slot.turn", "turn").alias("turn"),
        F.coalesce("slot.depth", F.lit(0)).alias("depth"),
        F.when(is_scheduled, F.col("call_id")).alias("call_id"),
        F.when(is_scheduled, _is_result().cast("long"))
        .otherwise(role_rank)
        .alias("role"),
        F.col("turn").alias("logged_turn"),
    )


def _canonical_json() -> Column:
    """Serialise a message to JSON with fields in alphabetical order, omitting null fields."""
    arguments = F.coalesce(_parse_arguments(), F.col("arguments").cast("variant"))
    call = F.struct(
        arguments.alias("arguments"),
        F.col("call_id").alias("id"),
        F.col("tool").alias("name"),
    )
    message = F.struct(
        F.col("text").alias("content"),
        "role",
        F.when(_is_result(), F.col("call_id")).alias("tool_call_id"),
        F.when(_is_call(), F.array(call)).alias("tool_calls"),
    )
    return F.to_json(message, {"ignoreNullFields": "true"})


def _validation_errors(max_depth: int) -> Column:
    is_call, is_result = _is_call(), _is_result()
    checks = {
        "unknown role": F.col("role").isNull() | ~F.col("role").isin(*ROLES),
        "unknown tool": is_call & F.col("schema").isNull(),
        "schema is not JSON": F.col("schema").isNotNull()
        & F.try_parse_json("schema").isNull(),
        "arguments are not JSON": is_call & _parse_arguments().isNull(),
        "call without result": is_call & F.col("many_results").isNull(),
        "result without call": is_result & F.col("slot").isNull(),
        "identifier used twice": is_call & F.col("many_calls"),
        "several results": is_result & F.col("many_results"),
        "reference to unknown call": is_call & F.col("needs_unknown"),
        "circular reference": is_call & F.col("in_cycle"),
    }
    errors = F.array_compact(
        F.array(*(F.when(failed, error) for error, failed in checks.items()))
    )
    schema_errors = find_schema_errors(
        _parse_arguments(), F.try_parse_json("schema"), max_depth
    )
    can_validate = F.col("schema").isNotNull() & _parse_arguments().isNotNull()
    return F.concat(errors, F.when(can_validate, schema_errors).otherwise(F.array()))

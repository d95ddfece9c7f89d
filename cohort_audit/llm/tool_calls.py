"""Join tool calls to their results, sort and validate them, and serialise conversations as canonical JSON.

The messages table has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_call_id`` and ``tool_calls``. The last is an
array of (``id``, ``name``, ``arguments``, ``depends_on``), where ``arguments`` is a JSON string and ``depends_on``
lists the ids of calls whose results are required. A message with role ``tool`` is the result of ``tool_call_id``.

Everything runs in Spark SQL, and no step collects a whole conversation. Calls are joined on conversation and id, and
are only ever grouped per message, as they already are in the input.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    create_map,
    explode,
    flatten,
    floor,
    forall,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from cohort_audit.frames import with_columns_evaluated_once, named_struct
from cohort_audit.llm.documents import materialize_results
from cohort_audit.llm.grouping import group_size, skew_join_groups
from cohort_audit.operators.running import with_running_aggregates
from cohort_audit.runtime import materialize

JsonSchema = Mapping[str, Any]

MESSAGE_COLUMNS = ("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
# Regexes that identify each JSON Schema type in canonical JSON.
TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "number": r"^-?\d",
    "integer": r"^-?\d+(\.0)?$",
    "boolean": "^(true|false)$",
    "null": "^null$",
}
# Supported JSON Schema validation keywords, and annotation keywords that need no validation.
CHECKED_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
DESCRIPTIVE_KEYWORDS = {"title", "description", "default", "examples"}


def canonical_json(text: Column) -> Column:
    """Return compact JSON with sorted keys, or null if the input is malformed or has duplicate keys."""
    return to_json(try_parse_json(text))


def matches_schema(value: Column, schema: JsonSchema) -> Column:
    """Check whether a variant conforms to a JSON Schema. Raises ``ValueError`` for unsupported keywords."""
    if unsupported := set(schema) - CHECKED_KEYWORDS - DESCRIPTIVE_KEYWORDS:
        raise ValueError(
            f"These schema keywords are not supported: {', '.join(sorted(unsupported))}"
        )
    text = coalesce(to_json(value), lit("null"))
    checks = []
    number = when(text.rlike(TYPE_PATTERNS["number"]), text.try_cast("double"))
    fields = value.try_cast("map<string,variant>")
    properties = schema.get("properties", {})
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        checks.append(text.rlike("|".join(TYPE_PATTERNS[name] for name in types)))
    if "enum" in schema:
        checks.append(
            text.isin(
                *(canonical_json(lit(json.dumps(choice))) for choice in schema["enum"])
            )
        )
    if "minimum" in schema:
        checks.append(number >= schema["minimum"])
    if "maximum" in schema:
        checks.append(number <= schema["maximum"])
    if "items" in schema:
        checks.append(
            forall(
                value.try_cast("array<variant>"),
                lambda item: matches_schema(item, schema["items"]),
            )
        )
    checks += [map_contains_key(fields, name) for name in schema.get("required", ())]
    checks += [
        ~map_contains_key(fields, name) | matches_schema(fields[name], subschema)
        for name, subschema in properties.items()
    ]
    if (extra_schema := schema.get("additionalProperties", True)) is not True:
        extras = map_values(map_filter(fields, lambda name, _: ~name.isin(*properties)))
        checks.append(
            forall(
                extras,
                lambda x: (
                    lit(False)
                    if extra_schema is False
                    else matches_schema(x, extra_schema)
                ),
            )
        )
    # A check that does not apply to the value's type evaluates to null and counts as a pass.
    return ~coalesce(array_contains(array(lit(True), *checks), False), lit(False))


def dependency_levels(calls: Column) -> Column:
    """Map each call id in a message to the length of its longest dependency chain within that message.

    Uses Kahn's algorithm, one level per pass. Calls that are part of a cycle, or depend on one, are omitted.
    """
    ids = array_distinct(array_compact(calls["id"]))

    def assign_level(acc: Column, level: Column) -> Column:
        pending = array_except(ids, map_keys(acc))
        blocked = F.filter(
            calls, lambda call: arrays_overlap(call["depends_on"], pending)
        )["id"]
        ready = array_except(pending, blocked)
        return map_concat(acc, map_from_arrays(ready, array_repeat(level, size(ready))))

    return aggregate(
        transform(ids, lambda _, level: level),
        create_map().cast("map<string,int>"),
        assign_level,
    )


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, JsonSchema]
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``json`` and ``faults`` for each message, with results nested in their calls.

    ``tool_schemas`` maps each tool to the JSON Schema of its arguments. A message's calls are sorted topologically,
    with ties in input order and cyclic calls last. Each call includes its parsed arguments and its result.

    Validation errors are listed in ``faults``: ``missing_id``, ``duplicate_id``, ``unknown_tool``,
    ``malformed_arguments`` (kept as text), ``invalid_arguments``, ``missing_result``, ``early_result``,
    ``unknown_dependency`` (not called in or before this turn) and ``dependency_cycle``. A result with no matching call
    remains a separate message, flagged ``orphan_result``. If a call has several results, the earliest is linked and
    the rest remain separate messages, flagged ``duplicate_result``.

    Rows are deduplicated on ``MESSAGE_COLUMNS``, and other columns are ignored. All rows with a null ``conv_id`` form
    one conversation. Null fields are omitted from the JSON.
    """

    def build_linked_messages() -> DataFrame:
        hashed_df = messages.select(*MESSAGE_COLUMNS).withColumn(
            "message", _message_digest()
        )
        is_result = col("role").eqNullSafe("tool")
        results = materialize(
            hashed_df.filter(is_result)
            .distinct()
            .withColumn("link", _link_key("tool_call_id"))
        )
        call_messages = hashed_df.filter(~is_result & (size("tool_calls") > 0)).drop(
            "role", "text", "tool_call_id"
        )
        calls = materialize(_validate_calls(call_messages.distinct(), tool_schemas))
        links = materialize(_build_call_links(calls, results))

        faults = coalesce("faults", array()).alias("faults")
        non_result_df = hashed_df.filter(~is_result).dropDuplicates(["message"])
        joined_df = non_result_df.join(
            _collect_calls_with_results(calls, links), "message", "left"
        )
        message_json = _to_json_object(
            content=col("text"), role=col("role"), tool_calls=col("calls")
        )
        result_fault = when(coalesce("calls", lit(0)) == 0, "orphan_result")
        result_fault = result_fault.when(
            col("message") != col("result.message"), "duplicate_result"
        )
        unlinked_df = _with_links(results, links).filter(result_fault.isNotNull())
        unlinked_json = _to_json_object(
            content=col("text"), role=col("role"), tool_call_id=col("tool_call_id")
        )
        return joined_df.select(
            "conv_id", "turn", message_json.alias("json"), faults
        ).union(
            unlinked_df.select("conv_id", "turn", unlinked_json, array(result_fault))
        )

    return materialize_results(messages.sparkSession, build_linked_messages)


def format_conversations(
    messages: DataFrame, tool_schemas: Mapping[str, JsonSchema], max_messages: int = 256
) -> DataFrame:
    """Group the output of :func:`link_tool_calls` into conversation records.

    Each record has ``conv_id``, ``part``, ``n_messages``, ``json``, ``faults`` and ``valid`` (true if it has no
    faults). Conversations longer than ``max_messages`` are split into parts, numbered from 0. Messages are sorted by
    turn, nulls first; within a part, ties are broken by their JSON.
    """
    linked_df = link_tool_calls(messages, tool_schemas).withColumn(
        "conversation", _conversation_key()
    )
    sizes_df = linked_df.groupBy("conversation").agg(group_size())
    oversized_df = materialize(sizes_df.filter(col("group_size") > max_messages))
    joined_df = skew_join_groups(
        linked_df, oversized_df, ["conversation"], "left", strategy=None
    ).withColumn("messages", lit(1))
    sort_keys = [col("turn"), xxhash64("json", "faults")]
    numbered_df = with_running_aggregates(
        joined_df.filter("group_size IS NOT NULL"),
        ["conversation"],
        sort_keys,
        sums=["messages"],
    )
    combined_df = joined_df.filter("group_size IS NULL").unionByName(
        numbered_df, allowMissingColumns=True
    )

    sorted_messages = sort_array(collect_list(struct("turn", "json")))["json"]
    part = zeroifnull(floor((col("messages_so_far") - 1) / max_messages)).alias("part")
    records = combined_df.groupBy("conv_id", part).agg(
        count("*").alias("n_messages"),
        concat(lit('{"messages":['), array_join(sorted_messages, ","), lit("]}")).alias(
            "json"
        ),
        _collect_faults().alias("faults"),
    )
    return records.withColumn("valid", size("faults") == 0)


def _validate_calls(
    call_messages: DataFrame, tool_schemas: Mapping[str, JsonSchema]
) -> DataFrame:
    """Return one row per call, with its dependency ``level`` and the ``faults`` detectable from its message alone."""
    levels_df = with_columns_evaluated_once(
        call_messages, levels=dependency_levels(col("tool_calls"))
    )
    exploded_df = levels_df.select(
        "conv_id",
        "turn",
        "message",
        "levels",
        posexplode("tool_calls").alias("written", "call"),
    )
    calls = with_columns_evaluated_once(
        exploded_df, parsed=try_parse_json("call.arguments")
    )
    call, parsed = col("call"), col("parsed")
    level = try_element_at("levels", call["id"])
    checks = (
        when(call["name"] == name, matches_schema(parsed, schema))
        for name, schema in tool_schemas.items()
    )
    faults = _fault_array(
        missing_id=call["id"].isNull(),
        unknown_tool=call["name"].isNull() | ~call["name"].isin(*tool_schemas),
        malformed_arguments=parsed.isNull(),
        invalid_arguments=parsed.isNotNull() & ~coalesce(*checks, lit(True)),
        dependency_cycle=call["id"].isNotNull() & level.isNull(),
    )
    new_columns = {"link": _link_key("call.id"), "level": level, "faults": faults}
    return calls.withColumns(new_columns).drop("levels", "parsed")


def _build_call_links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate by link key: the number of ``calls``, the first call's turn (``called_at``) and earliest ``result``."""
    call_refs = calls.select(
        "link", lit(1).alias("calls"), col("turn").alias("called_at")
    )
    result_refs = results.select(
        "link", struct("turn", "message", "text").alias("result")
    )
    all_refs = _explode_dependencies(calls).select("link")
    for refs in (call_refs, result_refs):
        all_refs = all_refs.unionByName(refs, allowMissingColumns=True)
    min_aggs = (F.min(name).alias(name) for name in ("called_at", "result"))
    return all_refs.groupBy("link").agg(
        count("calls").alias("calls"), *min_aggs, group_size()
    )


def _with_links(df: DataFrame, links: DataFrame) -> DataFrame:
    return skew_join_groups(df, links, ["link"], "left", strategy="shuffle_hash")


def _explode_dependencies(calls: DataFrame) -> DataFrame:
    deps_df = calls.select(
        "conv_id",
        "turn",
        "message",
        explode(array_compact("call.depends_on")).alias("needed"),
    )
    return deps_df.withColumn("link", _link_key("needed"))


def _collect_calls_with_results(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per ``message``, with its sorted ``calls``, their results and their combined ``faults``."""
    unresolved_df = (
        _with_links(_explode_dependencies(calls), links)
        .filter("calls = 0 OR called_at > turn")
        .select("message", array(lit("unknown_dependency")).alias("faults"))
    )
    faults = _fault_array(
        duplicate_id=col("call.id").isNotNull() & (col("calls") > 1),
        missing_result=col("result").isNull(),
        early_result=col("result.turn") < col("turn"),
    )
    entry = struct(
        col("level").isNull(),
        "level",
        "written",
        "call",
        col("result.text").alias("result"),
    )
    entries_df = _with_links(calls, links).select(
        "message", entry.alias("entry"), concat("faults", faults).alias("faults")
    )

    def format_call(call_entry: Column) -> Column:
        call = call_entry["call"]
        arguments = coalesce(
            try_parse_json(call["arguments"]), call["arguments"].cast("variant")
        )
        dependency_ids = sort_array(array_distinct(array_compact(call["depends_on"])))
        depends_on = when(size(dependency_ids) > 0, dependency_ids)
        id_fields = {"id": call["id"], "name": call["name"]}
        return named_struct(
            arguments=arguments,
            depends_on=depends_on,
            **id_fields,
            result=call_entry["result"],
        )

    sorted_calls = transform(sort_array(collect_list("entry")), format_call)
    by_message = entries_df.unionByName(
        unresolved_df, allowMissingColumns=True
    ).groupBy("message")
    return by_message.agg(
        sorted_calls.alias("calls"), _collect_faults().alias("faults")
    )


def _message_digest() -> Column:
    return unhex(sha2(to_json(struct(*MESSAGE_COLUMNS)), 256))


def _conversation_key() -> Column:
    """Build a non-null join key from ``conv_id``."""
    return to_json(array("conv_id"))


def _link_key(id_col: str) -> Column:
    """Build a join key from the conversation and call id. A null id falls back to a key unique to its message."""
    return coalesce(concat(_conversation_key(), col(id_col)), F.hex("message"))


def _to_json_object(**fields: Column) -> Column:
    return to_json(named_struct(**fields), {"ignoreNullFields": "true"})


def _fault_array(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _collect_faults() -> Column:
    return sort_array(array_distinct(flatten(collect_set("faults"))))

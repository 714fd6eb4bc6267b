"""Conversations with tool calls, as canonical JSON records.

Only built-in functions: calls are joined to their results by identifier, put in an order
in which each call follows the call whose result it uses, and their arguments are checked
against the tool's parameter schema.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.texts import stored

# Types of a parameter schema, as patterns over the type names of parsed JSON values.
TYPE_PATTERNS = {
    "string": "STRING", "boolean": "BOOLEAN", "number": r"BIGINT|FLOAT|DOUBLE|DECIMAL.*",
    "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID",
}

# Schema keywords that are checked, and those that only describe.
CHECKED = {"type", "enum", "properties", "required", "items", "additionalProperties"}
DESCRIBING = {"$schema", "$id", "$comment", "title", "description", "default", "examples", "deprecated"}


def _types(value: Column, names: list[str]) -> Column:
    """Whether a JSON value is of one of the types. Whole numbers such as 5.0 are integers."""
    kind = F.schema_of_variant(value)
    tests = F.lit(False)
    for name in names:
        if name == "integer":
            number = F.try_variant_get(value, "$", "double")
            tests = tests | (kind.rlike(f"^({TYPE_PATTERNS['number']})$") & (number == F.floor(number)))
        else:
            tests = tests | kind.rlike(f"^({TYPE_PATTERNS[name]})$")
    return F.coalesce(tests, F.lit(False))


def _faults(value: Column, schema: dict, name: str = "") -> list[Column]:
    """What keeps a JSON value from meeting its schema: arrays of short texts, null where all
    is well. A value that is absent has no faults; ``name`` is its path within the arguments."""
    if unknown := set(schema) - CHECKED - DESCRIBING:
        raise ValueError(f"unsupported keyword in a parameter schema: {', '.join(sorted(unknown))}")
    found = []
    if "type" in schema and name:
        types = [schema["type"]] if isinstance(schema["type"], str) else list(schema["type"])
        found.append(F.when(value.isNotNull() & ~_types(value, types), F.array(F.lit(f"{name} is not of type {' or '.join(types)}"))))
    if "enum" in schema:
        allowed = [json.dumps(x, ensure_ascii=False, separators=(",", ":")) for x in schema["enum"]]
        found.append(F.when(value.isNotNull() & ~F.to_json(value).isin(allowed), F.array(F.lit(f"{name} is not an allowed value"))))
    properties, required = schema.get("properties", {}), schema.get("required", ())
    is_object = F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))
    for key in [*properties, *(k for k in required if k not in properties)]:
        inner, path = F.try_variant_get(value, f"$['{key}']", "variant"), f"{name}.{key}" if name else key
        if key in required:
            found.append(F.when(is_object & inner.isNull(), F.array(F.lit(f"missing {path}"))))
        found += _faults(inner, properties.get(key, {}), path)
    if properties and not schema.get("additionalProperties"):
        extra = F.array_except(F.json_object_keys(F.to_json(value)), F.array(*map(F.lit, properties)))
        start = f"unexpected {name}." if name else "unexpected "
        found.append(F.when(is_object, F.transform(F.array_sort(extra), lambda k: F.concat(F.lit(start), k))))
    if "items" in schema:
        elements = F.try_variant_get(value, "$", "array<variant>")
        found.append(F.array_distinct(F.flatten(F.transform(elements, lambda x: _all(_faults(x, schema["items"], f"{name}[]"))))))
    return found


def _all(faults: list[Column]) -> Column:
    return F.flatten(F.array_compact(F.array(*faults, F.array().cast("array<string>"))))


def _problems(tool: Column, parsed: Column, schemas: dict[str, dict]) -> Column:
    """What is wrong with a call's arguments, as an array of short texts."""
    checks = F.when(tool.isNull() | ~tool.isin(list(schemas)), F.array(F.lit("unknown tool")))
    checks = checks.when(parsed.isNull() | ~F.schema_of_variant(parsed).startswith("OBJECT"),
                         F.array(F.lit("arguments are not a JSON object")))
    for name, schema in schemas.items():
        checks = checks.when(tool == name, _all(_faults(parsed, schema)))
    return checks


def _with_depth(calls: DataFrame) -> DataFrame:
    """Adds ``depth``: how many calls must come before this one. A call in a circle, or
    behind one, gets null.

    Each round doubles the distance that every call looks back, so a chain of n calls
    takes log2(n) rounds. A call whose predecessor is not in its conversation is a root.
    """
    known = calls.select(F.col("conv_id").alias("c"), F.col("call_id").alias("i"))
    links = stored(
        calls.select("conv_id", "call_id", "after")
        .join(known, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("after") == F.col("i")), "left")
        .select("conv_id", "call_id", F.col("i").alias("back"),
                F.when(F.col("i").isNull(), 0).otherwise(1).cast("long").alias("depth")))
    total = calls.count()
    for _ in range(math.ceil(math.log2(total + 1)) + 1 if total else 0):
        if links.filter("back IS NOT NULL").isEmpty():
            break
        ahead = links.select(F.col("conv_id").alias("c"), F.col("call_id").alias("i"),
                             F.col("back").alias("next_back"), F.col("depth").alias("more"))
        links = stored(
            links.join(ahead, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("back") == F.col("i")), "left")
            .select("conv_id", "call_id", F.col("next_back").alias("back"),
                    (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")))
    order = links.select(F.col("conv_id").alias("c"), F.col("call_id").alias("i"),
                         F.when(F.col("back").isNull(), F.col("depth")).alias("depth"))
    return (calls.join(order, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("call_id") == F.col("i")), "left")
            .drop("c", "i"))


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One JSON record per plain message, per tool call with its result, and per stray result.

    ``messages`` has conv_id, turn, role, text and, for tools, call_id, tool, arguments (JSON
    text) and after (identifier of the call whose result this call uses). A row with a
    ``tool`` is a call; a row of role ``tool`` is the result of its ``call_id``. ``schemas``
    maps a tool's name to its JSON schema: type (one or several), enum, properties, required,
    items and additionalProperties, at any depth. Arguments that the schema does not name are
    problems unless additionalProperties is true. Other keywords that would restrict values
    are refused with a ValueError.

    Returns conv_id, depth, turn, kind (message, call, result, repeated call or repeated
    result), call_id, problems (array, empty if all is well) and json. In each conversation
    the order by depth, turn, call_id puts every call after the call it uses; plain messages
    keep depth 0. JSON is canonical: keys sorted, no white space. Of calls or results with
    the same identifier the one of the smallest turn is linked and ordered. Each further one
    is a row of its own, of a repeated kind and without a depth. A call without an
    identifier, in a circle or without a result is kept and reported.
    """
    rows = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments", "after")
    is_call, is_result = F.col("tool").isNotNull(), F.col("role") == "tool"
    # Which row of an identifier counts is settled by a small aggregate per identifier. The
    # stored row number tells it from the further rows, even from equal ones.
    content = F.xxhash64("turn", "text", "tool", "arguments", "after")
    tagged = stored(rows.filter(F.col("call_id").isNotNull() & (is_call | is_result))
                    .withColumn("row", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("row_key", F.struct("turn", content.alias("content"), "row"))
    calls, results = tagged.filter(is_call), tagged.filter(~is_call)
    first_calls = stored(calls.groupBy("conv_id", "call_id")
                         .agg(F.min_by(F.struct("row", "turn", "tool", "arguments", "after"), "row_key").alias("call"),
                              F.count("*").alias("copies"))
                         .select("conv_id", "call_id", "call.*", "copies"))
    first_results = (results.groupBy("conv_id", "call_id")
                     .agg(F.min_by(F.struct("turn", "text"), "row_key").alias("result"),
                          F.count("*").alias("results"))
                     .select(F.col("conv_id").alias("result_conv"), F.col("call_id").alias("result_id"),
                             F.col("result.turn").alias("result_turn"), F.col("result.text").alias("result"),
                             "results"))
    result_rows = results.groupBy("conv_id", "call_id").agg(F.min("row_key")["row"].alias("row"))
    more_calls = calls.join(first_calls.select("row"), "row", "left_anti").select(
        "conv_id", "call_id", "turn", "tool", "arguments", "after", F.lit("repeated call").alias("repeated"))
    more_results = results.join(result_rows.select("row"), "row", "left_anti").select(
        "conv_id", "call_id", "turn", F.col("text").alias("result"), F.lit("repeated result").alias("repeated"))
    linked = (_with_depth(first_calls.drop("row")).join(
        first_results.hint("shuffle_hash"),
        F.col("conv_id").eqNullSafe(F.col("result_conv")) & (F.col("call_id") == F.col("result_id")), "full"))
    unnamed = rows.filter(is_call & F.col("call_id").isNull()).select(
        "conv_id", "call_id", "turn", "tool", "arguments", "after", F.lit(1).alias("copies"),
        F.lit(0).cast("long").alias("depth"))
    for more in (unnamed, more_calls, more_results):
        linked = linked.unionByName(more, allowMissingColumns=True)

    linked = linked.withColumn("parsed", F.try_parse_json("arguments"))  # once per call, not per check
    parsed = F.col("parsed")
    wrong = _problems(F.col("tool"), parsed, schemas)
    found = F.when(F.col("repeated") == "repeated result", F.array("repeated"))
    found = found.when(F.col("repeated") == "repeated call", F.concat(wrong, F.array("repeated")))
    found = found.when(F.col("copies").isNull(), F.array(F.lit("result without a call"))).otherwise(
        F.concat(
            wrong,
            F.array_compact(F.array(
                F.when(F.col("call_id").isNull(), F.lit("call without an identifier")),
                F.when(F.col("results").isNull(), F.lit("call without a result")),
                F.when(F.col("copies") > 1, F.lit("repeated call")),
                F.when(F.col("results") > 1, F.lit("repeated result")),
                F.when(F.col("depth").isNull(), F.lit("calls wait for each other"))))))
    record = F.struct(
        F.coalesce(parsed, F.try_parse_json(F.to_json(F.struct(F.col("arguments").alias("invalid"))))).alias("arguments"),
        F.coalesce("call_id", "result_id").alias("id"), F.col("tool").alias("name"),
        F.col("result"), F.lit("tool").alias("role"))
    tools = linked.select(
        F.coalesce("conv_id", "result_conv").alias("conv_id"), "depth",
        F.coalesce("turn", "result_turn").alias("turn"),
        F.coalesce("repeated", F.when(F.col("copies").isNull(), "result").otherwise("call")).alias("kind"),
        F.coalesce("call_id", "result_id").alias("call_id"), found.alias("problems"),
        F.to_json(record).alias("json"))
    plain = rows.filter(~is_call & (~F.coalesce(is_result, F.lit(False)) | F.col("call_id").isNull())).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), "turn", F.lit("message").alias("kind"), "call_id",
        F.array().cast("array<string>").alias("problems"),
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("json"))
    return plain.unionByName(tools)

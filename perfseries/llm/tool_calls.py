"""Tool calls of chats: linked with their results, ordered, checked and written as canonical JSON.

Everything runs on built-in functions. A conversation is never gathered in one
place, so one with very many calls is spread like any others.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfseries.llm.storage import written

#: The types of a JSON schema and how the stored values' types begin.
_TYPES = {"string": ["STRING"], "integer": ["BIGINT", "DECIMAL(38,0)"], "number": ["BIGINT", "DOUBLE", "DECIMAL", "FLOAT"],
          "boolean": ["BOOLEAN"], "array": ["ARRAY"], "object": ["OBJECT"], "null": ["VOID"]}


def call_levels(calls: DataFrame) -> DataFrame:
    """`conv_id, call_id, level`: how many calls a call (`conv_id, call_id, after`) waits for, one after another.

    `after` is the call whose result it uses. A call that is not there counts as
    none. In a circle the level is null. Each round doubles the distance that
    every call has looked back, so rounds grow with the logarithm of the longest chain.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"))
    chain = calls.select("conv_id", "call_id", "after")
    back = written(chain.join(known.withColumn("there", F.lit(True)), ["conv_id", "after"], "left")
                   .select("conv_id", "call_id", F.when(F.col("there"), F.col("after")).alias("after"),
                           F.coalesce("there", F.lit(False)).cast("int").alias("level")), "levels")
    for _ in range(ceil(log2(back.count() + 2)) + 1):
        if back.where("after is not null").isEmpty():
            break
        step = back.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("next"), F.col("level").alias("more"))
        waiting = back.where("after is not null").join(step, ["conv_id", "after"])
        back = written(back.where("after is null").unionByName(
            waiting.select("conv_id", "call_id", F.col("next").alias("after"), (F.col("level") + F.col("more")).alias("level"))), "levels")
    return back.select("conv_id", "call_id", F.when(F.col("after").isNull(), F.col("level")).alias("level"))


def _argument_errors(types: Column, parameters: Column) -> Column:
    """What is wrong with arguments of the given types, as sorted messages; null parameters mean an unknown tool."""
    def fits(p: Column) -> Column:
        out = F.lit(False)
        for name, starts in _TYPES.items():
            found = F.lit(False)
            for start in starts:
                found = found | types[p["name"]].startswith(start)
            out = out | ((p["type"] == name) & found)
        return out
    present = lambda p: F.array_contains(F.map_keys(types), p["name"])
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~present(p)), lambda p: F.concat(F.lit("missing "), p["name"]))
    wrong = F.transform(F.filter(parameters, lambda p: present(p) & ~fits(p)), lambda p: F.concat(F.lit("wrong type "), p["name"]))
    extra = F.transform(F.array_except(F.map_keys(types), F.transform(parameters, lambda p: p["name"])),
                        lambda n: F.concat(F.lit("unknown "), n))
    return (F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).when(types.isNull(), F.array(F.lit("arguments are not an object")))
            .otherwise(F.array_sort(F.concat(missing, wrong, extra))))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, or result without a call: `conv_id, call_id, turn, level, status, errors, message`.

    `calls` has `conv_id, call_id, turn, name, arguments, after`; `results` has
    `conv_id, call_id, content`; `schemas` has `name, parameters`, the latter an
    array of `name, type, required`. Sorting a conversation by `level, turn,
    call_id` puts each call behind those that it needs. `status` is `linked`,
    `no result`, `no call` or `circular`. `message` is JSON with sorted keys and
    no spaces. Calls or results repeated under one id count once, the smallest.
    Rows without an id are left out, as nothing can refer to them.
    """
    key = ["conv_id", "call_id"]
    known = "conv_id is not null and call_id is not null"
    one = written(calls.where(known).groupBy(*key).agg(F.min(F.struct("turn", "name", "arguments", "after")).alias("c"))
                  .select(*key, "c.*"), "calls")
    answers = results.where(known).groupBy(*key).agg(F.min(F.struct("content")).alias("r"))
    tools = schemas.groupBy("name").agg(F.min("parameters").alias("parameters"))
    joined = (one.withColumn("called", F.lit(True)).join(call_levels(one), key, "left").join(answers, key, "full")
              .join(tools, "name", "left"))
    value = F.try_parse_json("arguments")
    types = F.transform_values(F.from_json("arguments", "map<string,variant>"), lambda _, v: F.coalesce(F.schema_of_variant(v), F.lit("VOID")))
    status = (F.when(F.col("called").isNull(), "no call").when(F.col("level").isNull(), "circular")
              .when(F.col("r").isNull(), "no result").otherwise("linked"))
    typed = joined.select(*key, "turn", "level", "called", "name", "parameters", "r", status.alias("status"), value.alias("arguments"),
                          F.when(F.schema_of_variant(value).startswith("OBJECT"), types).alias("types"))
    message = F.to_json(F.struct("arguments", F.col("call_id").alias("id"), "name", F.col("r.content").alias("result")))
    return typed.select(*key, "turn", "level", "status", F.when(F.col("called"), _argument_errors(F.col("types"), F.col("parameters")))
                        .alias("errors"), message.alias("message"))

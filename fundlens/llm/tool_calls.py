"""Tool calls of chats: linked to their results, ordered, checked and written as JSON.

Calls and results are rows of one table. They are joined by identifier, put in an order
in which each stands after what it follows from, and checked against their tool's schema.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.plans.storage import cut_lineage

HALF = re.compile("[\ud800-\udfff]")
KINDS = {
    "string": lambda v: isinstance(v, str),
    "integer": lambda v: isinstance(v, int) and not isinstance(v, bool),
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "boolean": lambda v: isinstance(v, bool),
    "object": lambda v: isinstance(v, dict),
    "array": lambda v: isinstance(v, list),
    "null": lambda v: v is None,
}


def faults(value: object, schema: dict, where: str = "$") -> list[str]:
    """Where a value breaks a JSON schema of types, required keys, items, enums and bounds."""
    kind = schema.get("type")
    if kind and not any(KINDS[k](value) for k in ([kind] if isinstance(kind, str) else kind)):
        return [f"{where}: not of type {kind}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{where}: not an allowed value")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            found.append(f"{where}: out of bounds")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{where}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for key, inner in value.items():
            if key in known:
                found += faults(inner, known[key], f"{where}.{key}")
            elif schema.get("additionalProperties", True) is False:
                found.append(f"{where}.{key}: unknown")
    if isinstance(value, list) and "items" in schema:
        for k, inner in enumerate(value):
            found += faults(inner, schema["items"], f"{where}[{k}]")
    return found


def written(found: list[str]) -> list[str]:
    """Faults as text that can be stored, whatever keys the arguments have."""
    return [HALF.sub("\ufffd", x) for x in found]


def refuse(name: str) -> None:
    """Infinity and not-a-number are no JSON."""
    raise ValueError(name)


def check_arguments(tool: Column, arguments: Column, schemas: dict[str, dict]) -> Column:
    """A struct of the arguments as canonical JSON and what is wrong with them.

    Canonical JSON has sorted keys and no blanks. It is null if the arguments are null
    or not JSON.
    """

    def body(names: pa.Array, values: pa.Array) -> pa.Array:
        texts, wrong = [], []
        for name, raw in zip(names.to_pylist(), values.to_pylist()):
            try:
                value = json.loads(raw, parse_constant=refuse) if raw is not None else None
                text = json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))
                # Half of a surrogate pair is no character and stays written as its escape.
                text = HALF.sub(lambda m: f"\\u{ord(m[0]):04x}", text)
            except (ValueError, RecursionError):
                value, text = None, None
            if raw is None or text is None:
                texts.append(None)
                wrong.append(["$: no arguments" if raw is None else "$: not JSON"])
            else:
                texts.append(text)
                wrong.append(
                    faults(value, schemas[name]) if name in schemas else ["$: unknown tool"]
                )
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(map(written, wrong), pa.list_(pa.string()))],
            ["arguments", "faults"],
        )

    body.__annotations__ = dict.fromkeys(("names", "values", "return"), pa.Array)
    return F.arrow_udf(body, "arguments string, faults array<string>")(tool, arguments)


def depths(links: DataFrame) -> DataFrame:
    """How many steps each ``(conv_id, id)`` stands after the start of its chain.

    ``links`` has ``after``, the id that a record follows from, or null. Each round joins
    every record to the one as far ahead again, so a chain of n records takes log n
    rounds. Records in a circle, which have no order, get null.
    """
    ids = links.select("conv_id", "id").distinct()
    known = ids.select("conv_id", F.col("id").alias("after"), F.lit(True).alias("known"))
    now = cut_lineage(
        links.join(known, ["conv_id", "after"], "left").select(
            "conv_id", "id",
            F.when(F.col("known"), F.col("after")).alias("ahead"),
            F.when(F.col("known"), 1).otherwise(0).cast("long").alias("depth"),
        )
    )
    most = now.count()
    reach = 1
    while reach <= 2 * most and now.where("ahead is not null").limit(1).count():
        further = now.select(
            "conv_id", F.col("id").alias("ahead"), F.col("ahead").alias("next"),
            F.col("depth").alias("more"),
        )
        now = cut_lineage(
            now.join(further, ["conv_id", "ahead"], "left").select(
                "conv_id", "id", F.col("next").alias("ahead"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            )
        )
        reach *= 2
    return now.select("conv_id", "id", F.expr("if(ahead is null, depth, null)").alias("depth"))


def link_calls(records: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call with its result, its place in the chat and a JSON line.

    ``records`` has ``conv_id``, ``id``, ``kind`` (``call`` or ``result``), ``after`` (the
    id of the call whose result led to this one, or null), ``tool`` and ``body``, the
    arguments as JSON or the result as text. Rows are joined on chat and id. Repeated
    rows of an id count once, the smallest body first. Rows without an id are left out. A
    call without a result stays, with a null result; a result without a call stays, with
    null in the call's columns and a fault that says so.
    ``depth`` orders calls so that each comes after the one it follows from; it is null
    in a circle. ``faults`` is empty for arguments that fit their schema.
    """
    whole = records.where("conv_id is not null and id is not null")
    least = F.min(F.struct("body", "tool", "after")).alias("r")
    calls = whole.where("kind = 'call'").groupBy("conv_id", "id").agg(least)
    calls = calls.select("conv_id", "id", "r.tool", "r.body", "r.after")
    results = whole.where("kind = 'result'").groupBy("conv_id", "id").agg(F.min("body").alias("result"))
    order = depths(calls.select("conv_id", "id", "after"))
    linked = (
        calls.withColumn("called", F.lit(True))
        .join(results.hint("shuffle_hash"), ["conv_id", "id"], "full")
        .join(order, ["conv_id", "id"], "left")
        .withColumn("checked", check_arguments(F.col("tool"), F.col("body"), schemas))
        .select(
            "conv_id", "id", "depth", "tool", "checked.arguments",
            F.when(F.col("called"), F.col("checked.faults"))
            .otherwise(F.array(F.lit("$: result without a call")))
            .alias("faults"),
            "result",
        )
    )
    quoted = lambda name: F.expr(f"substring(to_json(array({name})), 2, length(to_json(array({name}))) - 2)")
    line = F.concat(
        F.lit('{"arguments":'), F.coalesce("arguments", F.lit("null")),
        F.lit(',"id":'), quoted("id"),
        F.lit(',"result":'), F.when(F.col("result").isNull(), "null").otherwise(quoted("result")),
        F.lit(',"tool":'), F.when(F.col("tool").isNull(), "null").otherwise(quoted("tool")),
        F.lit("}"),
    )
    return linked.withColumn("json", line)

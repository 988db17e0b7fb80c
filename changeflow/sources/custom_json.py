"""Custom (non-envelope) JSON change messages flattened by a declared mapping.

Bodies are parsed once into a ``variant``; unreadable JSON is NULL. Leaves
are read by path with ``try_variant_get``, arrays are exploded with native
generators, delimited text is split into named columns and source op codes
are mapped to change ops, all as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from dataclasses import field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.times import parse_event_time
from changeflow.sources.envelope import dedupe_positions


def with_body(msgs: DataFrame, dedupe: bool = True) -> DataFrame:
    """Record positions with the parsed body (``body`` variant, ``readable``).

    Copies of a position are dropped unless ``dedupe`` is false (streams
    deduplicate with a watermark before this step).
    """
    base = dedupe_positions(msgs) if dedupe else msgs
    return base.withColumn("body", F.try_parse_json("msg_value")).withColumn("readable", F.col("body").isNotNull())


def field(path: str, dtype: str, body: str = "body") -> Column:
    """A typed leaf of the body by JSON path (``$.a.b``); NULL when missing or of another shape."""
    return F.try_variant_get(F.col(body), path, dtype)


def has_field(path: str, body: str = "body") -> Column:
    """Whether the path holds a non-null value."""
    return F.try_variant_get(F.col(body), path, "variant").isNotNull() & ~F.is_variant_null(
        F.try_variant_get(F.col(body), path, "variant")
    )


def parse_op_map(spec: str) -> dict[str, str]:
    """``i:INS,u:UPD,d:DEL`` as ``{source code: op}``."""
    out = {}
    for pair in spec.split(","):
        op, code = pair.split(":", 1)
        out[code.strip()] = op.strip()
    return out


def map_ops(code: Column, op_map: Mapping[str, str]) -> Column:
    """Map source op codes to change ops; unmapped codes give NULL."""
    expr = None
    for source_code, op in op_map.items():
        expr = (F.when(code == F.lit(source_code), F.lit(op)) if expr is None
                else expr.when(code == F.lit(source_code), F.lit(op)))
    return expr


def split_tuple(text: Column, sep: str, names: list[str]) -> dict[str, Column]:
    """Split delimited text into named parts; short text gives NULL parts."""
    parts = F.split(text, "\\Q" + sep + "\\E")
    ok = F.size(parts) >= len(names)
    return {n: F.when(ok, F.get(parts, i)) for i, n in enumerate(names)}


def explode_primitive_array(df: DataFrame, array: Column, pos_name: str, value_name: str) -> DataFrame:
    """One row per element with its position; a NULL array gives one row of NULLs.

    An empty array gives no rows. NULL elements are kept.
    """
    elements = F.when(
        array.isNull(), F.array(F.struct(F.lit(None).cast("int").alias("p"), F.lit(None).cast("string").alias("v")))
    ).otherwise(F.transform(array, lambda x, i: F.struct(i.cast("int").alias("p"), x.cast("string").alias("v"))))
    return df.select("*", F.explode(elements).alias("_e")).select(
        "*", F.col("_e.p").alias(pos_name), F.col("_e.v").alias(value_name)
    ).drop("_e")


def explode_object_array(df: DataFrame, array: Column, pos_name: str, element_name: str) -> DataFrame:
    """One row per object element with its position; NULL or empty arrays give none."""
    return df.select("*", F.posexplode(array).alias(pos_name, element_name)).withColumn(
        pos_name, F.col(pos_name).cast("int")
    )


def event_time(path: str = "$.time") -> Column:
    """Event time of a custom message from mixed date or epoch text."""
    return parse_event_time(field(path, "string"))


# ---------------------------------------------------------------- mapping


@dataclass
class TupleField:
    """A delimited text leaf split into named columns."""

    path: str
    sep: str
    names: list[str]


@dataclass
class ArrayField:
    """An array leaf that gives one row per element, numbered from 0 in ``position``.

    ``columns`` names the column of text elements, or maps output names to
    ``(field, type)`` of object elements. A missing array of text gives one
    row of NULLs, a missing array of objects none; an empty array gives none.
    """

    path: str
    position: str
    columns: str | dict[str, tuple[str, str]]


@dataclass
class JsonMapping:
    """Declared flattening of a nested JSON message into change columns.

    ``columns`` maps output names to ``(path, type)``; ``required`` lists
    paths whose absence drops the message; ``tuple_field`` splits one text
    leaf; ``array_field`` gives a row per element of one array; ``id``, ``ts`` and ``op`` name the paths promoted to the system
    columns, with ``op_map`` written ``i:<code>,u:<code>,d:<code>``.
    """

    columns: dict[str, tuple[str, str]]
    required: list[str] = dc_field(default_factory=list)
    tuple_field: TupleField | None = None
    array_field: ArrayField | None = None
    id: str | None = None
    ts: str | None = None
    op: str | None = None
    op_map: str | None = None


def flatten_json(msgs: DataFrame, mapping: JsonMapping, dedupe: bool = True) -> DataFrame:
    """Flatten custom JSON messages by ``mapping``, one row per record position (and element of its array).

    Adds a ``reason`` column for messages to drop: ``unreadable``,
    ``missing:<path>``, ``bad_tuple`` (text without the separator) or
    ``unmapped_op``; NULL for kept rows. Missing optional leaves give NULL.
    """
    bodies = with_body(msgs, dedupe)
    cols = [field(path, dtype).alias(name) for name, (path, dtype) in mapping.columns.items()]
    reason = F.when(~F.col("readable"), F.lit("unreadable"))
    for path in mapping.required:
        reason = reason.when(~has_field(path), F.lit(f"missing:{path}"))
    if mapping.tuple_field is not None:
        tf = mapping.tuple_field
        text = field(tf.path, "string")
        parts = split_tuple(text, tf.sep, tf.names)
        cols += [parts[n].alias(n) for n in tf.names]
        reason = reason.when(text.isNotNull() & ~text.contains(tf.sep), F.lit("bad_tuple"))
    if mapping.ts is not None:
        cols.append(event_time(mapping.ts).alias("ums_ts_"))
    if mapping.id is not None:
        cols.append(field(mapping.id, "bigint").alias("ums_id_"))
    if mapping.op is not None:
        op = map_ops(field(mapping.op, "string"), parse_op_map(mapping.op_map))
        cols.append(op.alias("ums_op_"))
        reason = reason.when(op.isNull(), F.lit("unmapped_op"))
    flat = bodies.select("msg_topic", "msg_partition", "msg_offset", "msg_ts", *cols, reason.alias("reason"), "body")
    return flat if mapping.array_field is None else explode_field(flat, mapping.array_field)


def explode_field(flat: DataFrame, array: ArrayField) -> DataFrame:
    """One row per element of the array in each ``body``; a message with a ``reason`` to drop stays one row."""
    kept = F.col("reason").isNull()
    if isinstance(array.columns, str):
        return explode_primitive_array(flat, F.when(kept, field(array.path, "array<string>")), array.position, array.columns)
    element = "struct<" + ", ".join(f"`{name}`: {dtype}" for name, dtype in array.columns.values()) + ">"
    elements = F.when(kept, field(array.path, f"array<{element}>")).otherwise(F.array(F.lit(None).cast(element)))
    out = explode_object_array(flat, elements, array.position, "_element")
    return out.select("*", *(F.col("_element")[name].alias(c) for c, (name, _) in array.columns.items())).drop("_element")


# --------------------------------------------------------------- inference

_POS = ("msg_topic", "msg_partition", "msg_offset")


def _leaf_kind(value: Column) -> Column:
    """Wire type of a primitive variant value."""
    t = F.schema_of_variant(value)
    return (
        F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("long"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("double"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def _is_object(value: Column) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT")


def _present(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)


_ENTRY = "array<struct<path: string, type: string, node: variant>>"


def _entry(path: Column, kind: Column, node: Column) -> Column:
    return F.struct(path.alias("path"), kind.alias("type"), node.alias("node"))


def _no_entries() -> Column:
    return F.array().cast(_ENTRY)


def _children(path: Column, node: Column) -> Column:
    """Entries for every present child of an object node.

    Primitives and primitive arrays become typed leaves; objects become
    ``jsonobject`` entries that are expanded at the next level; arrays of
    objects become ``jsonarray`` entries plus one untyped ``path[]`` node per
    object element. The variant kind of each child is computed once.
    """
    entries = F.map_entries(F.try_variant_get(node, "$", "map<string,variant>"))
    kinded = F.transform(entries, lambda e: F.struct(
        e["key"].alias("key"), e["value"].alias("child"),
        F.when(_present(e["value"]), F.substring_index(F.schema_of_variant(e["value"]), "<", 1)).alias("kind"),
    ))

    def per_child(e: Column) -> Column:
        child, kind = e["child"], e["kind"]
        child_path = F.concat_ws(".", path, e["key"])
        is_object, is_array = kind == "OBJECT", kind == "ARRAY"
        items = F.when(is_array, F.filter(F.try_variant_get(child, "$", "array<variant>"), _present))
        objects = F.filter(items, _is_object)
        holds_objects = F.coalesce(F.size(objects) > 0, F.lit(False))
        element_type = _combine_types(F.array_distinct(F.transform(items, _leaf_kind)), F.lit("empty"))
        leaf = (
            F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("long"))
            .when(kind.isin("DECIMAL", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), F.lit("double"))
            .when(kind == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("string"))
        )
        entry_type = (
            F.when(is_object, F.lit("jsonobject"))
            .when(is_array & holds_objects, F.lit("jsonarray"))
            .when(is_array, F.concat(element_type, F.lit("array")))
            .otherwise(leaf)
        )
        own = F.array(_entry(child_path, entry_type, F.when(is_object, child)))
        elements = F.when(
            is_array & holds_objects,
            F.transform(objects, lambda o: _entry(F.concat(child_path, F.lit("[]")), F.lit(None).cast("string"), o)),
        ).otherwise(_no_entries())
        return F.when(kind.isNotNull(), F.concat(own, elements)).otherwise(_no_entries())

    return F.flatten(F.transform(kinded, per_child))


def nesting(text: Column) -> Column:
    """Depth of nested objects in JSON text; braces inside strings do not count."""
    braces = F.regexp_replace(F.regexp_replace(text, r'"(?:[^"\\]|\\.)*+"', ""), "[^{}]+", "")
    depths = F.aggregate(
        F.split(braces, ""), F.struct(F.lit(0).alias("depth"), F.lit(0).alias("deepest")),
        lambda seen, brace: F.struct(
            (seen["depth"] + F.when(brace == "{", 1).when(brace == "}", -1).otherwise(0)).alias("depth"),
            F.greatest(seen["deepest"], seen["depth"] + F.when(brace == "{", 1).otherwise(0)).alias("deepest")))
    return depths["deepest"]


def infer_json_mapping(bodies: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Draft a flattening mapping: every leaf path with a type inferred from all bodies.

    Paths join object keys with dots; elements of an array of objects add
    ``[]`` after the array name. Leaves are primitive values and arrays of
    primitives (``<type>array``). An array without values takes the type of
    the other arrays at its path, and ``stringarray`` if there are none.
    Arrays of objects also get a ``jsonarray`` row and objects a
    ``jsonobject`` row. ``messages`` counts bodies where the path holds a
    non-null value. Types combine across all bodies: integers widen to
    double, and any text or conflict gives string.

    Each level of nesting is one generator step over the same rows (typed
    entries pass through, object nodes expand into their children), so the
    walk is a single narrow pass; the result is one grouped aggregation.
    """
    readable = bodies.where("readable")
    if max_depth is None:
        # One aggregate pass over the bodies gives the number of levels to walk.
        max_depth = readable.select(F.max(nesting(F.to_json("body")))).first()[0] or 0
    rows = readable.select(
        *_POS, F.lit(None).cast("string").alias("path"), F.lit(None).cast("string").alias("type"),
        F.col("body").alias("node"),
    )
    for _ in range(max_depth):
        keep = F.when(F.col("type").isNotNull(), F.array(_entry(F.col("path"), F.col("type"), F.lit(None).cast("variant"))))
        expand = F.when(F.col("node").isNotNull() & _is_object(F.col("node")), _children(F.col("path"), F.col("node")))
        step = F.concat(F.coalesce(keep, _no_entries()), F.coalesce(expand, _no_entries()))
        rows = rows.select(*_POS, F.explode(step).alias("e")).select(*_POS, "e.path", "e.type", "e.node")
    found = rows.where(F.col("type").isNotNull())
    return found.groupBy("path").agg(
        F.count_distinct(*_POS).alias("messages"),
        F.collect_set("type").alias("types"),
    ).select("path", _combine_types(F.col("types"), F.lit("string")).alias("type"), "messages")


def _combine_types(types: Column, empty: Column) -> Column:
    """One type from the set of types seen; ``empty`` when the set is empty."""
    filled = F.exists(types, lambda t: t.endswith("array") & (t != "emptyarray"))
    types = F.when(filled, F.array_remove(types, "emptyarray")).otherwise(
        F.transform(types, lambda t: F.when(t == "emptyarray", "stringarray").otherwise(t)))
    arrays = F.forall(types, lambda t: t.endswith("array") & (t != "jsonarray"))
    elements = F.transform(types, lambda t: F.regexp_replace(t, "array$", ""))
    return (
        F.when(F.size(types) == 0, empty)
        .when(F.size(types) == 1, F.get(types, 0))
        .when(F.forall(types, lambda t: t.isin("long", "double")), F.lit("double"))
        .when(arrays & F.forall(elements, lambda t: t.isin("long", "double")), F.lit("doublearray"))
        .when(arrays, F.lit("stringarray"))
        .otherwise(F.lit("string"))
    )


def as_changes(df: DataFrame, id: str | None, ts: str, op: str | None = None, op_map: str | None = None) -> DataFrame:
    """Promote source columns to the system columns of a change row.

    ``ts`` is parsed as mixed event-time text (epochs or date text);
    ``op`` codes are mapped with ``op_map`` (``i:<code>,u:<code>,d:<code>``);
    rows with an unmapped op get a NULL op for the caller to reject.
    """
    out = df.withColumn("ums_ts_", parse_event_time(F.col(ts).cast("string")))
    if id is not None:
        out = out.withColumn("ums_id_", F.col(id).cast("bigint"))
    if op is not None:
        mapped = map_ops(F.col(op).cast("string"), parse_op_map(op_map)) if op_map else F.lower(F.col(op))
        out = out.withColumn("ums_op_", mapped)
    return out

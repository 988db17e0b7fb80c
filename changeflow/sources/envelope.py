"""Raw change-topic records: classification and envelope decoding.

A record carries a key ``<protocol>.<seven-part namespace>[...<salt>]`` and a
self-describing JSON envelope::

    {"protocol": {"type": ...},
     "schema": {"namespace": ..., "fields": [{"name", "type", "nullable"}, ...]},
     "payload": [{"tuple": [cell, ...]}, ...]}

Cells are strings bound to fields by position. Bodies are parsed once into a
``variant`` (``try_parse_json``), which keeps every digit of unquoted numbers
and marks unreadable JSON as NULL, and fields are read from it with
``try_variant_get``. Each message is bound by its own field list, so two
producers of one table may order fields differently.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import model
from changeflow.functions import times

FIELDS_TYPE = "array<struct<name: string, type: string, nullable: boolean>>"
PAYLOAD_TYPE = "array<struct<tuple: array<string>>>"


def dedupe_positions(msgs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per record position (and ``extra`` columns); rows at one position are copies.

    Because copies are identical, jobs remove them after narrowing rows to
    the columns they need, so the shuffle carries those columns rather than
    whole message bodies.
    """
    if any(isinstance(f.dataType, T.MapType | T.VariantType) for f in msgs.schema.fields):
        return msgs.dropDuplicates([*model.POSITION, *extra])
    # Copies are identical rows, so a whole-row distinct (a hash aggregate
    # without buffers) removes them without sorting.
    return msgs.distinct()


def _key_parts(key: Column) -> tuple[Column, Column, Column]:
    """Protocol, namespace and salt from a message key (NULL for a blank key)."""
    has_key = key.isNotNull() & (key != F.lit(""))
    main = F.substring_index(key, "...", 1)
    dot = F.instr(main, ".")
    protocol = F.when(has_key, F.when(dot > 0, F.substring_index(main, ".", 1)).otherwise(main))
    namespace = F.when(has_key & (dot > 0), F.substr(main, dot + 1))
    salt_at = F.instr(key, "...")
    salt = F.when(has_key & (salt_at > 0), F.substr(key, salt_at + 3))
    return protocol, namespace, salt


def with_routing(msgs: DataFrame) -> DataFrame:
    """Add the parsed body and the routing fields of each record.

    Added columns: ``body`` (variant, NULL when unreadable), ``readable``,
    ``body_protocol`` and ``body_namespace`` (from the envelope, lower-cased),
    ``protocol`` and ``namespace`` (from the key when it is neither NULL nor
    empty, else from the body, lower-cased) and ``salt``.
    """
    body = F.try_parse_json(F.col("msg_value"))
    key = F.col("msg_key")
    k_protocol, k_namespace, salt = _key_parts(key)
    has_key = key.isNotNull() & (key != F.lit(""))
    out = msgs.withColumn("body", body)
    body_protocol = F.lower(F.try_variant_get(F.col("body"), "$.protocol.type", "string"))
    body_namespace = F.lower(F.try_variant_get(F.col("body"), "$.schema.namespace", "string"))
    return (
        out.withColumn("readable", F.col("body").isNotNull())
        .withColumn("body_protocol", body_protocol)
        .withColumn("body_namespace", body_namespace)
        .withColumn("protocol", F.when(has_key, F.lower(k_protocol)).otherwise(F.col("body_protocol")))
        .withColumn("namespace", F.when(has_key, F.lower(k_namespace)).otherwise(F.col("body_namespace")))
        .withColumn("salt", salt)
    )


def namespace_prefix(namespace: Column, parts: int = 4) -> Column:
    """The first ``parts`` dot-separated parts of a namespace."""
    return F.substring_index(namespace, ".", parts)


def namespace_part(namespace: Column, index: int) -> Column:
    """One part of a namespace, counting from 0; NULL when absent."""
    return F.get(F.split(namespace, r"\."), index)


def table_name(namespace: Column) -> Column:
    """Lower-cased name of the table a namespace or a sink fed from it stands for (its fourth part without ``_cur``)."""
    return F.regexp_replace(F.lower(namespace_part(namespace, 3)), r"_cur\z", "")


def message_kind(protocol: Column, namespace: Column, readable: Column) -> Column:
    """``data``, ``control`` or ``invalid`` for a classified record."""
    seven = F.coalesce(F.size(F.split(namespace, r"\.")) == 7, F.lit(False))
    ok = readable & seven
    return (
        F.when(ok & protocol.isin(*model.DATA_PROTOCOLS), F.lit("data"))
        .when(ok & protocol.isin(*model.CONTROL_PROTOCOLS), F.lit("control"))
        .otherwise(F.lit("invalid"))
    )


def classify_messages(msgs: DataFrame) -> DataFrame:
    """Label each distinct record with its protocol, namespace and kind."""
    routed = with_routing(msgs)
    return dedupe_positions(routed.select(
        *model.POSITION,
        "protocol",
        "namespace",
        message_kind(F.col("protocol"), F.col("namespace"), F.col("readable")).alias("kind"),
    ))


def select_namespace(routed: DataFrame, prefix: str) -> DataFrame:
    """Records whose namespace starts with the given four parts (any version or shard)."""
    return routed.where(namespace_prefix(F.col("namespace")) == F.lit(prefix.lower()))


def select_protocols(routed: DataFrame, protocols: tuple[str, ...]) -> DataFrame:
    return routed.where(F.col("protocol").isin(*protocols))


def with_envelope(routed: DataFrame) -> DataFrame:
    """Add ``field_names`` (lower-cased), ``field_types`` and ``payload`` from the body."""
    fields = F.try_variant_get(F.col("body"), "$.schema.fields", FIELDS_TYPE)
    payload = F.try_variant_get(F.col("body"), "$.payload", PAYLOAD_TYPE)
    return (
        routed.withColumn("_fields", fields)
        .withColumn("field_names", F.transform(F.col("_fields"), lambda f: F.lower(f["name"])))
        .withColumn("field_types", F.transform(F.col("_fields"), lambda f: F.lower(f["type"])))
        .withColumn("payload", payload)
        .drop("_fields")
    )


def explode_tuples(enveloped: DataFrame) -> DataFrame:
    """One row per payload element with ``tuple_pos`` (from 0) and ``tuple``.

    Records without a payload array give no rows.
    """
    keep = [c for c in enveloped.columns if c not in ("payload", "body")]
    # The outer form keeps Spark from adding filters on the payload, each of which would parse the body again.
    return enveloped.select(
        *keep, F.posexplode_outer(F.col("payload")).alias("tuple_pos", "_element")
    ).where(F.col("tuple_pos").isNotNull()).withColumn("tuple", F.col("_element.tuple")).drop("_element")


def cell_map(names: Column, cells: Column) -> Column:
    """Map each field name to the cell at the same position; short tuples omit fields."""
    n = F.least(F.size(names), F.coalesce(F.size(cells), F.lit(0)))
    n = F.greatest(n, F.lit(0))
    return F.map_from_arrays(F.slice(names, 1, n), F.slice(F.coalesce(cells, F.array().cast("array<string>")), 1, n))


def decode_envelopes(msgs: DataFrame) -> DataFrame:
    """One row per payload tuple of every readable envelope, cells bound by name."""
    tuples = explode_tuples(with_envelope(with_routing(msgs)).where("readable"))
    # Copies are removed while cells are still arrays (hashable), then bound.
    narrow = dedupe_positions(tuples.select(
        *model.POSITION,
        "tuple_pos",
        F.col("body_protocol").alias("protocol"),
        F.col("body_namespace").alias("namespace"),
        "field_names",
        "tuple",
    ))
    return narrow.select(
        *model.POSITION, "tuple_pos", "protocol", "namespace",
        cell_map(F.col("field_names"), F.col("tuple")).alias("cells"),
    )


def discover_schemas(msgs: DataFrame) -> DataFrame:
    """Distinct envelope schemas per protocol and namespace, with message counts."""
    declared = F.try_variant_get(F.col("body"), "$.schema.fields", FIELDS_TYPE)
    enveloped = with_envelope(with_routing(msgs).where("readable")).withColumn("field_types", F.transform(declared, lambda f: f["type"]))
    schemas = dedupe_positions(enveloped.select(*model.POSITION, "body_protocol", "body_namespace", "field_names", "field_types"))
    return schemas.groupBy(
        F.col("body_protocol").alias("protocol"),
        F.col("body_namespace").alias("namespace"),
        "field_names",
        "field_types",
    ).agg(F.count(F.lit(1)).alias("messages"))


# ------------------------------------------------------------------ typing

INTEGER = r"^-?[0-9]+\z"
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,18})?\z"
SIGNED_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]{1,18})?\z"
FLOATING = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BASE64 = r"^[A-Za-z0-9+/]*={0,2}\z"
DECIMAL_TYPE = "decimal(38,18)"


def strict_cell_ok(field_type: Column, cell: Column) -> Column:
    """Whether a cell holds a valid value of its declared wire type.

    Integers are an optional minus and digits within range, decimals plain
    numbers fitting decimal(38,18), booleans ``true``/``false``, dates
    ``yyyy-MM-dd``, datetimes ``yyyy-MM-dd HH:mm:ss`` with an optional
    fraction, and binaries padded base64. Doubles are finite numbers, also with
    an exponent or spaces around them. Nothing else is trimmed and ``_NULL_``
    is ordinary text.
    """
    return cell.isNull() | (
        F.when(field_type == "long", cell.rlike(INTEGER) & cell.try_cast("bigint").isNotNull())
        .when(field_type == "int", cell.rlike(INTEGER) & cell.try_cast("int").isNotNull())
        .when(field_type == "decimal", cell.rlike(PLAIN_DECIMAL) & cell.try_cast(DECIMAL_TYPE).isNotNull())
        .when(field_type.isin("double", "float"), F.trim(cell).rlike(FLOATING) & (F.abs(cell.try_cast("double")) < F.lit(float("inf"))))
        .when(field_type == "boolean", cell.isin("true", "false"))
        .when(field_type == "date", times.parse_strict_date(cell).isNotNull())
        .when(field_type == "datetime", times.parse_dash_datetime(cell).isNotNull())
        .when(field_type == "binary", cell.rlike(BASE64) & (F.length(cell) % 4 == 0))
        .otherwise(F.lit(True))
    )


def strict_value(cell: Column, spark_type: str) -> Column:
    """Typed value of a strictly valid cell for the target Spark type."""
    t = spark_type.lower()
    if t in ("bigint", "long"):
        return F.when(cell.rlike(INTEGER), cell.try_cast("bigint"))
    if t in ("int", "integer"):
        return F.when(cell.rlike(INTEGER), cell.try_cast("int"))
    if t.startswith("decimal"):
        return F.when(cell.rlike(PLAIN_DECIMAL), cell.try_cast(t))
    if t in ("double", "float"):
        return F.when(F.trim(cell).rlike(FLOATING), cell.try_cast(t))
    if t == "boolean":
        return F.when(cell == "true", F.lit(True)).when(cell == "false", F.lit(False))
    if t == "date":
        return times.parse_strict_date(cell)
    if t == "timestamp":
        return times.parse_dash_datetime(cell)
    if t == "binary":
        return F.try_to_binary(cell, F.lit("base64"))
    return cell


def lenient_value(cell: Column, spark_type: str) -> Column:
    """Typed value after trimming; blank, ``_NULL_`` and bad values become NULL."""
    trimmed = F.regexp_replace(cell, r"^\s+|\s+$", "")
    c = F.when((trimmed != "") & (trimmed != "_NULL_"), trimmed)
    t = spark_type.lower()
    if t in ("bigint", "long"):
        return F.when(c.rlike(SIGNED_INTEGER), c.try_cast("bigint"))
    if t in ("int", "integer"):
        return F.when(c.rlike(SIGNED_INTEGER), c.try_cast("int"))
    if t.startswith("decimal"):
        return F.when(c.rlike(SIGNED_DECIMAL), c.try_cast(t))
    if t in ("double", "float"):
        return F.when(c.rlike(FLOATING), c.try_cast(t))
    if t == "boolean":
        return F.when(F.lower(c) == "true", F.lit(True)).when(F.lower(c) == "false", F.lit(False))
    if t == "date":
        return times.parse_strict_date(c)
    if t == "timestamp":
        return times.parse_dash_datetime(c)
    if t == "binary":
        return F.try_to_binary(c, F.lit("base64"))
    return c


def bind_strict(tuples: DataFrame, columns: Mapping[str, str], key: str | None) -> DataFrame:
    """Type tuples strictly by field name and label the rejected ones.

    Adds one typed column per entry of ``columns`` (name to Spark type) and a
    ``reason`` column: ``short_tuple`` when the tuple has fewer cells than
    fields, ``bad_cell`` when any cell fails its declared type, ``null_key``
    when ``key`` is NULL, else NULL. Missing fields give NULL values.
    """
    names, types, cells = F.col("field_names"), F.col("field_types"), F.col("tuple")
    short = F.coalesce(F.size(cells), F.lit(0)) < F.size(names)
    checks = F.zip_with(types, F.slice(F.coalesce(cells, F.array().cast("array<string>")), 1, F.size(names)), strict_cell_ok)
    all_ok = F.forall(checks, lambda ok: ok)
    mapped = tuples.withColumn("_cells", cell_map(names, cells))
    typed = [strict_value(F.element_at(F.col("_cells"), name), t).alias(name) for name, t in columns.items()]
    out = mapped.select("*", *typed)
    reason = F.when(short, F.lit("short_tuple")).when(~all_ok, F.lit("bad_cell"))
    if key is not None:
        reason = reason.when(F.col(key).isNull(), F.lit("null_key"))
    return out.withColumn("reason", reason).drop("_cells")


def bind_declared(tuples: DataFrame) -> DataFrame:
    """Check tuples of any table by the types their own messages declare and keep their cells as text.

    Adds the system columns, ``cells`` (every other declared field to its
    text, JSON null to NULL) and ``reason``: ``short_tuple``, ``bad_cell`` or
    NULL. Tables and schema versions can be mixed.
    """
    bound = bind_strict(tuples, {model.ID: "bigint", model.TS: "timestamp", model.OP: "string"}, key=None)
    business = F.map_filter(cell_map(F.col("field_names"), F.col("tuple")), lambda name, _: ~name.isin(*model.SYSTEM_COLUMNS))
    return bound.withColumn("cells", business)


def bind_lenient(tuples: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Type tuples leniently by field name; every row is kept."""
    mapped = tuples.withColumn("_cells", cell_map(F.col("field_names"), F.col("tuple")))
    typed = [lenient_value(F.element_at(F.col("_cells"), name), t).alias(name) for name, t in columns.items()]
    return mapped.select("*", *typed).drop("_cells")


def data_tuples(msgs: DataFrame, table_prefix: str, protocols=(model.INITIAL, model.INCREMENT)) -> DataFrame:
    """Tuples of one table (first four namespace parts) and protocols from readable bodies.

    Copies of a record are not removed here; callers remove them once rows
    are narrowed (see :func:`dedupe_positions`).
    """
    routed = with_routing(msgs)
    chosen = select_protocols(select_namespace(routed, table_prefix), protocols)
    return explode_tuples(with_envelope(chosen.where("readable")))


def strict_changes(msgs: DataFrame, table_prefix: str, columns: Mapping[str, str], key: str,
                   protocols=(model.INITIAL, model.INCREMENT)) -> DataFrame:
    """Strictly typed change rows of one table with a ``reason`` for rejects, one per distinct tuple."""
    typed = bind_strict(data_tuples(msgs, table_prefix, protocols), columns, key)
    narrow = typed.select(*model.POSITION, "tuple_pos", "protocol", "namespace", *columns, "reason", "tuple")
    return dedupe_positions(narrow, ("tuple_pos",))


def lenient_changes(msgs: DataFrame, table_prefix: str, columns: Mapping[str, str],
                    protocols=(model.INITIAL, model.INCREMENT)) -> DataFrame:
    """Leniently typed rows of one table, one per distinct tuple."""
    typed = bind_lenient(data_tuples(msgs, table_prefix, protocols), columns)
    narrow = typed.select(*model.POSITION, "tuple_pos", "protocol", "namespace", *columns)
    return dedupe_positions(narrow, ("tuple_pos",))


def reject_counts(msgs: DataFrame, table_prefix: str, columns: Mapping[str, str], key: str,
                  protocols=(model.INITIAL, model.INCREMENT)) -> DataFrame:
    """Rejected changes per namespace version and reason, unreadable bodies included.

    One pass: an unreadable record becomes a single ``unreadable`` row (with
    no version), every tuple of a readable one is typed strictly.
    """
    routed = select_protocols(select_namespace(with_routing(msgs), table_prefix), protocols)
    enveloped = with_envelope(routed)
    no_tuple = F.array(F.struct(F.lit(None).cast("array<string>").alias("tuple")))
    elements = F.when(F.col("readable"), F.col("payload")).otherwise(no_tuple)
    keep = [c for c in enveloped.columns if c not in ("payload", "body")]
    tuples = enveloped.select(*keep, F.posexplode(elements).alias("tuple_pos", "_element")).withColumn(
        "tuple", F.col("_element.tuple")).drop("_element")
    typed = bind_strict(tuples, columns, key)
    reason = F.when(~F.col("readable"), F.lit("unreadable")).otherwise(F.col("reason"))
    version = F.when(F.col("readable"), namespace_part(F.col("namespace"), 4))
    rejected = typed.select(*model.POSITION, "tuple_pos", version.alias("ns_version"), reason.alias("reason"))
    rejected = dedupe_positions(rejected.where(F.col("reason").isNotNull()), ("tuple_pos",))
    return rejected.groupBy("ns_version", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def cast_rows(tuples: DataFrame, columns: Mapping[str, str], mode: str = "strict",
              key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Type decoded tuples and split them into ``(rows, rejects)``.

    ``strict`` drops a row with any bad cell, a short tuple or a NULL key
    (rejects keep a ``reason``); ``lenient`` nulls bad cells and keeps every
    row (no rejects).
    """
    if mode == "lenient":
        typed = bind_lenient(tuples, columns)
        return typed, typed.limit(0)
    if mode != "strict":
        raise ValueError(f"unknown cast mode {mode!r}")
    typed = bind_strict(tuples, columns, key)
    return typed.where(F.col("reason").isNull()).drop("reason"), typed.where(F.col("reason").isNotNull())

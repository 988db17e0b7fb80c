"""Sink shaping: the rows each kind of store receives, testable offline.

A sink is a shaping transform followed by a stock Spark writer. Shaping is
deterministic, so a replayed batch produces the same messages, document ids
and cells as the first run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.values import WIRE_TIMESTAMP, md5_row_key, wire_string, wire_type
from changeflow.model import ACTIVE, ID, OP, TS
from changeflow.operators.changes import active_flag, op_is

def _json(col: Column) -> Column:
    return F.to_json(col, {"ignoreNullFields": "false"})


def envelope_fields(df: DataFrame, system: Sequence[str] = (ID, TS, OP)) -> list[tuple[str, str, bool]]:
    """``(name, wire type, nullable)`` of every column, system columns first and not nullable."""
    types = {f.name: f.dataType for f in df.schema.fields}
    order = [c for c in system if c in types] + [c for c in df.columns if c not in system]
    return [(c, wire_type(types[c]), c not in system) for c in order]


# Rows numbered together when they are packed into messages.
BUCKET_ROWS = 20_000


def encode_envelopes(df: DataFrame, namespace: str, protocol: str, batch_size: int = 50,
                     buckets: int | None = None, order_by: Sequence[str] = (ID,)) -> DataFrame:
    """Pack rows into self-describing envelope messages of at most ``batch_size`` tuples.

    Rows are spread over hash buckets of their content, numbered within each
    bucket in a fixed order and cut into groups of ``batch_size``; each group
    becomes one message. Only bucket-local windows are used, so packing
    parallelises, and the same rows always give the same messages. Rows are
    expected to be distinct (a snapshot has one row per key); identical rows
    would share a bucket.
    Output: ``msg_key`` (``protocol.namespace``), ``tuple_count``, ``msg_value``.
    """
    n_buckets = buckets or df.count() // BUCKET_ROWS + 1
    fields = envelope_fields(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(*[wire_string(name, types[name]) for name, _, _ in fields])
    all_cols = [F.col(c) for c in df.columns]
    bucketed = df.select(
        F.pmod(F.xxhash64(*all_cols), F.lit(n_buckets)).alias("_bucket"),
        *[F.col(c) for c in order_by],
        F.sha2(_json(F.struct(*all_cols)), 256).alias("_tie"),
        cells.alias("_tuple"),
    )
    w = Window.partitionBy("_bucket").orderBy(*order_by, "_tie")
    numbered = bucketed.withColumn("_group", F.floor((F.row_number().over(w) - 1) / F.lit(batch_size)))
    packed = numbered.groupBy("_bucket", "_group").agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order_by], "_tie", "_tuple"))).alias("_rows")
    )
    schema = F.struct(
        F.lit(namespace).alias("namespace"),
        F.array(*[
            F.struct(F.lit(n).alias("name"), F.lit(t).alias("type"), F.lit(nullable).alias("nullable"))
            for n, t, nullable in fields
        ]).alias("fields"),
    )
    body = F.struct(
        F.struct(F.lit(protocol).alias("type")).alias("protocol"),
        schema.alias("schema"),
        F.transform(F.col("_rows"), lambda r: F.struct(r["_tuple"].alias("tuple"))).alias("payload"),
    )
    return packed.select(
        F.lit(f"{protocol}.{namespace}").alias("msg_key"),
        F.size("_rows").cast("int").alias("tuple_count"),
        _json(body).alias("msg_value"),
    )


def json_value_columns(df: DataFrame) -> list[Column]:
    """Columns rendered for JSON documents: timestamps as wire text, the rest typed."""
    out = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            out.append(F.date_format(F.col(f.name), WIRE_TIMESTAMP).alias(f.name))
        elif f.dataType.typeName() == "date":
            out.append(F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name))
        else:
            out.append(F.col(f.name))
    return out


def encode_flat_json(df: DataFrame, namespace: str, protocol: str, keep_system: bool = True,
                     key_suffix: Column | None = None) -> DataFrame:
    """One flat JSON object per row for a downstream topic.

    With ``keep_system`` the system columns stay and ``namespace`` and
    ``protocol`` are added; otherwise ``ums_*`` columns are dropped. The
    key is ``protocol.namespace`` plus ``...<suffix>`` derived from the row,
    so replays give the same keys.
    """
    cols = df if keep_system else df.select(*[c for c in df.columns if not c.startswith("ums_")])
    extra = [F.lit(namespace).alias("namespace"), F.lit(protocol).alias("protocol")] if keep_system else []
    value = _json(F.struct(*json_value_columns(cols), *extra))
    key = F.lit(f"{protocol}.{namespace}")
    if key_suffix is not None:
        key = F.concat(key, F.lit("..."), key_suffix)
    return df.select(key.alias("msg_key"), value.alias("value"))


def search_actions(compacted: DataFrame, index_prefix: str, id_col: str, source_cols: Sequence[str]) -> DataFrame:
    """Search-index actions: date-suffixed index, document id, external version, action, source.

    The index suffix comes from the event time, not the wall clock, so a
    replay targets the same index.
    """
    source = _json(F.struct(*json_value_columns(compacted.select(*source_cols))))
    return compacted.select(
        F.concat(F.lit(index_prefix), F.date_format(TS, "yyyyMMdd")).alias("index_name"),
        F.col(id_col).cast("string").alias("doc_id"),
        F.col(ID).alias("version"),
        F.when(op_is("d"), F.lit("delete")).otherwise(F.lit("index")).alias("action"),
        source.alias("source"),
    )


def wide_cells(compacted: DataFrame, id_col: str, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """One cell per qualifier under the md5-salted row key, versioned by ``ums_id_``.

    ``ums_active_`` may be listed as a qualifier; it is derived from the op.
    Values are wire text (plain decimals); NULL stays NULL.
    """
    rows = compacted.withColumn(ACTIVE, active_flag())
    types = {f.name: f.dataType for f in rows.schema.fields}

    def text(q: str) -> Column:
        if types[q].typeName() == "decimal":
            return F.col(q).cast("string")
        return wire_string(q, types[q])

    cells = F.array(*[F.struct(F.lit(q).alias("qualifier"), text(q).alias("cell_value")) for q in qualifiers])
    return rows.select(
        md5_row_key(id_col).alias("row_key"),
        F.lit(family).alias("family"),
        F.col(ID).alias("version"),
        F.inline(cells),
    ).select("row_key", "family", "qualifier", "cell_value", "version")


def stored_versions(cells: DataFrame, family: str, qualifier: str = ID) -> DataFrame:
    """Per row key, the newest stored version cell as an integer (NULL if not integral)."""
    scoped = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    latest = scoped.groupBy("row_key").agg(F.max(F.struct("cell_version", "cell_value")).alias("_l"))
    value = F.trim(F.col("_l.cell_value"))
    return latest.select("row_key", F.when(value.rlike(r"^-?[0-9]+$"), value.try_cast("bigint")).alias("stored_version"))


def version_guarded_cells(compacted: DataFrame, cells: DataFrame, id_col: str, family: str,
                          qualifiers: Sequence[str]) -> DataFrame:
    """Cells of changes that are newer than the version already stored under their row key."""
    guard = stored_versions(cells, family)
    keyed = compacted.withColumn("row_key", md5_row_key(id_col)).join(guard, "row_key", "left")
    newer = keyed.where(F.col("stored_version").isNull() | (F.col("stored_version") < F.col(ID)))
    return wide_cells(newer.drop("row_key", "stored_version"), id_col, family, qualifiers)


def split_writable(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reason`` (first failing check) and ``writable`` so refused rows can be set aside.

    ``checks`` are ``(reason, failing condition)`` pairs in priority order.
    """
    reason = None
    for name, failing in checks:
        cond = F.coalesce(failing, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return df.withColumn("reason", reason).withColumn("writable", F.col("reason").isNull())


def decimal_fits(col: str, precision: int, scale: int) -> Column:
    """Whether a value fits ``decimal(precision, scale)``: absolute value below 10^(p-s)."""
    return F.abs(F.col(col)) < F.lit(10 ** (precision - scale))
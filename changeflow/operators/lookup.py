"""Enrichment of change rows from lookup tables.

Every lookup is an equi-join. NULL keys never match, which Spark's join
semantics already guarantee. No side is broadcast by hint: adaptive
execution measures the built side at run time and broadcasts it only when it
is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise it
keeps the sort-merge join and splits skewed partitions (a hot account on
the change side) with its skew-join handling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.values import md5_row_key

INTEGER_TEXT = r"^-?[0-9]+$"


def lookup(df: DataFrame, table: DataFrame, on: Sequence[str], select: Sequence[str | Column], how: str = "left") -> DataFrame:
    """Join ``select`` columns of ``table`` to ``df`` on equal ``on`` columns.

    ``how`` is ``left`` (one row per match, NULLs on a miss) or ``inner``
    (misses dropped). Join keys must be named alike on both sides.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"lookup supports left and inner joins, not {how!r}")
    right = table.select(*on, *select)
    return df.join(right, list(on), how)


def lookup_aggregates(df: DataFrame, table: DataFrame, group_by: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Left-join per-key aggregates of ``table``; grouping keys are the join keys.

    The lookup table is aggregated (combined map-side) before the join, so
    the join sees one row per key.
    """
    summary = table.groupBy(*group_by).agg(*aggs)
    return df.join(summary, list(group_by), "left")


def lookup_kv(df: DataFrame, kv: DataFrame, key: Column, value_col: str = "entry_value",
              key_col: str = "entry_key", alias: str = "_kv_value") -> DataFrame:
    """Left lookup of a key-value store by a key built from columns and literals.

    The built key is NULL when any part is NULL, so such rows are not looked up.
    """
    entries = kv.select(F.col(key_col).alias("_kv_key"), F.col(value_col).alias(alias))
    return df.withColumn("_kv_key", key).join(entries, "_kv_key", "left").drop("_kv_key")


def integer_text(col: Column, trim: bool = True) -> Column:
    """A bigint when the (trimmed) text is an optional minus and digits, else NULL."""
    text = F.trim(col) if trim else col
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def json_fields(col: Column, fields: dict[str, str]) -> dict[str, Column]:
    """Typed fields of a JSON text; unreadable text or a bad field gives NULL.

    Integer fields must hold integral JSON numbers; digits sent as text do not count.
    """
    parsed = F.try_parse_json(col)
    out = {}
    for name, dtype in fields.items():
        text = F.try_variant_get(parsed, f"$.{name}", "string")
        if dtype in ("int", "bigint"):
            number = F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant")) != "STRING"
            out[name] = F.when(number & text.rlike(INTEGER_TEXT), text.try_cast(dtype))
        else:
            out[name] = F.try_variant_get(parsed, f"$.{name}", dtype)
    return out


def latest_cells(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """Newest value per row key of each qualifier in one column family.

    One row per row key with one column per qualifier. Computed as one
    grouped aggregation (conditional ``max`` of ``(version, value)``).
    """
    scoped = cells.where((F.col("family") == family) & F.col("qualifier").isin(*qualifiers))
    aggs = [
        F.max(F.when(F.col("qualifier") == q, F.struct("cell_version", "cell_value")))["cell_value"].alias(q)
        for q in qualifiers
    ]
    return scoped.groupBy("row_key").agg(*aggs)


def lookup_by_row_key(df: DataFrame, cells: DataFrame, id_col: str, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """Left lookup of the newest cells under the md5-salted row key of ``id_col``."""
    keyed = df.withColumn("row_key", md5_row_key(id_col))
    return keyed.join(latest_cells(cells, family, qualifiers), "row_key", "left")


def union_lookup(batch: DataFrame, table: DataFrame, on: Sequence[str], op_col: str = "ums_op_",
                 fill_numbers: bool = True) -> DataFrame:
    """Append stored rows that share a key with the batch, aligned to the batch columns.

    Each stored row is added once however many batch rows share its key.
    Missing columns are filled: the op with ``i``, numbers with 0 (or NULL
    when ``fill_numbers`` is false) and the rest with NULL; extra stored
    columns are dropped. A ``source`` column tells ``batch`` from ``stored``.
    """
    keys = batch.select(*on).dropna().dropDuplicates()
    stored = table.join(keys, list(on), "left_semi")
    cols = []
    for field in batch.schema.fields:
        if field.name in stored.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == op_col:
            cols.append(F.lit("i").alias(field.name))
        elif fill_numbers and field.dataType.typeName() in ("long", "integer", "short", "byte", "double", "float", "decimal"):
            cols.append(F.lit(0).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    aligned = stored.select(*cols)
    return batch.withColumn("source", F.lit("batch")).unionByName(aligned.withColumn("source", F.lit("stored")))


def match_text(column: Column, term: str) -> tuple[str, Column]:
    """Search-style match of a text column against one term.

    A term with ``%`` or ``_`` is a SQL LIKE pattern over the whole text; a
    term with a space is a phrase bounded by the start, the end or a
    non-word character; any other term must equal the text. Returns the mode
    and the boolean match column (NULL text never matches).
    """
    if "%" in term or "_" in term:
        return "wildcard", F.coalesce(column.like(term), F.lit(False))
    if " " in term:
        pattern = r"(^|\W)\Q" + term + r"\E($|\W)"
        return "phrase", F.coalesce(column.rlike(pattern), F.lit(False))
    return "exact", F.coalesce(column == F.lit(term), F.lit(False))


def keyed_read(read: Callable[[list | None], DataFrame], keys: DataFrame, key: str, cap: int = 1000) -> DataFrame:
    """Read a lookup relation, restricted to the batch's keys when they are few.

    ``read(values)`` reads the relation, filtered with ``key IN values`` when
    ``values`` is given (a filter a JDBC source pushes into its query), or in
    full when it is ``None``. Up to ``cap`` distinct keys are collected and
    pushed down; with more keys the relation is read in full and the join
    does the filtering, so the result is the same either way.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct().limit(cap + 1).collect()
    if len(distinct) <= cap:
        return read([r[key] for r in distinct])
    return read(None)


def jdbc_reader(spark, url: str, table: str, key: str, properties: dict[str, str]) -> Callable[[list | None], DataFrame]:
    """A ``read`` function for :func:`keyed_read` over a database table."""

    def read(values: list | None) -> DataFrame:
        df = spark.read.jdbc(url, table, properties=properties)
        return df if values is None else df.where(F.col(key).isin(values))

    return read


def nested_filter(df: DataFrame, array: str, keep: Callable[[Column], Column], position: str, element: str) -> DataFrame:
    """Keep rows having an element of ``array`` for which ``keep`` holds, and expand all their elements.

    One output row per element of each kept row, with its position; rows
    without a matching element give nothing.
    """
    kept = df.where(F.exists(F.col(array), keep))
    return kept.select("*", F.posexplode(F.col(array)).alias(position, element)).drop(array)

"""Change application: compaction, snapshots and versioned merges.

The one invariant: per key, the change with the highest version (``ums_id_``)
wins, whatever the arrival order and however often it is replayed.

"Latest row per key" is computed as a grouped ``max`` over a struct whose
leading fields are the ordering keys and whose trailing fields carry the
row. Unlike a window, this aggregate is combined map-side before the
shuffle, so a key holding a third of all rows still sends at most one row
per input partition across the network. Carrying every column in the struct
also makes ties deterministic: identical repeats collapse into one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.model import ACTIVE, DELETE, ID, OP, TS, BEFORE


def op_is(op: str, col: str = OP) -> Column:
    """Case-insensitive test of the operation code."""
    return F.lower(F.col(col)) == F.lit(op)


def drop_before_images(df: DataFrame, op_col: str = OP) -> DataFrame:
    """Drop before-image rows (``b`` in any case)."""
    return df.where(~op_is(BEFORE, op_col) | F.col(op_col).isNull())


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a NULL key part, for quarantine."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.where(cond)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The greatest row per key by ``order`` (descending priority), all columns kept.

    ``order`` items are column names or expressions (already aliased); later
    columns of the row break the remaining ties.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    payload = [c for c in df.columns if c not in keys]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(c).alias(c) for c in payload]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def compact(changes: DataFrame, keys: Sequence[str], order: Sequence[str] = (ID, TS)) -> DataFrame:
    """Newest change per key by version (then event time), deletes kept.

    Before-images and NULL keys are dropped first.
    """
    return latest_per_key(drop_null_keys(drop_before_images(changes), keys), keys, list(order))


def compact_by_time(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Newest change per key by event time, then version, deletes kept."""
    return compact(changes, keys, order=(TS, ID))


def between_times(df: DataFrame, start, end, column: str = TS) -> DataFrame:
    """Event-time filter, inclusive at both ends (pushed to the Parquet scan)."""
    return df.where(F.col(column).between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))


def snapshot(changes: DataFrame, keys: Sequence[str], start=None, end=None) -> DataFrame:
    """Latest live row per key, optionally within an event-time range.

    Keys whose newest change is a delete are absent.
    """
    if start is not None and end is not None:
        changes = between_times(changes, start, end)
    latest = compact(changes, keys)
    return latest.where(~F.coalesce(op_is(DELETE), F.lit(False)))


def snapshots_at(changes: DataFrame, keys: Sequence[str], times: Mapping[str, str]) -> DataFrame:
    """The latest live row of each key at several points in time, from one pass over the changes.

    ``times`` maps a column name to a time; each column is a struct of the
    row's other columns, NULL where the key was absent or deleted.
    """
    rows = drop_null_keys(drop_before_images(changes), keys)
    fields = [ID, TS, *[c for c in changes.columns if c not in (ID, TS, *keys)]]
    limits = {name: F.lit(time).cast("timestamp") for name, time in times.items()}
    newest = [F.max(F.when(F.col(TS) <= limit, F.struct(*fields))).alias(name) for name, limit in limits.items()]
    found = rows.where(F.col(TS) <= F.greatest(*limits.values(), F.lit(None))).groupBy(*keys).agg(*newest)
    live = [F.when(~F.coalesce(op_is(DELETE, f"{name}.{OP}"), F.lit(False)), F.col(name)).alias(name) for name in times]
    return found.select(*keys, *live)


def active_flag(op_col: str = OP) -> Column:
    """``ums_active_``: 0 for a delete, 1 otherwise."""
    return F.when(op_is(DELETE, op_col), F.lit(0)).otherwise(F.lit(1)).cast("int")


def mark_active(changes: DataFrame, rename: dict[str, str] | None = None) -> DataFrame:
    """Replace the op with the sink-side active flag; optionally rename system columns."""
    out = changes.withColumn(ACTIVE, active_flag()).drop(OP)
    if rename:
        out = out.withColumnsRenamed(rename)
    return out


def plan_merge(target: DataFrame, compacted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label compacted changes ``insert``, ``update`` or ``stale`` against stored versions."""
    stored = target.select(*keys, F.col(ID).alias("stored_id"))
    joined = compacted.join(stored, list(keys), "left")
    action = (
        F.when(F.col("stored_id").isNull(), F.lit("insert"))
        .when(F.col(ID) > F.col("stored_id"), F.lit("update"))
        .otherwise(F.lit("stale"))
    )
    return joined.withColumn("action", action)


def _as_target_rows(changes: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """Change rows shaped as target rows (active flag instead of op)."""
    rows = changes.withColumn(ACTIVE, active_flag())
    return rows.select(*target_columns)


def merge_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str], versioned: bool = True) -> DataFrame:
    """Idempotent upsert of changes into a current-state table with soft deletes.

    A change is applied when its key is absent or, with ``versioned``, when
    its version is strictly greater than the stored one (without it, the
    newest change always wins). Deletes are stored with ``ums_active_ = 0``,
    so an older insert can never revive them. Applying the same changes
    again, in any order or batching, gives the same table.

    Implemented as one grouped aggregation over the union of stored rows and
    changes, with the stored row winning version ties; no join is needed and
    the aggregation is combined map-side, so hot keys do not skew a task.
    """
    columns = target.columns
    incoming = _as_target_rows(drop_null_keys(drop_before_images(changes), keys), columns)
    rank_stored = F.lit(1 if versioned else 0)
    rank_change = F.lit(0 if versioned else 1)
    stored = target.withColumn("_src", rank_stored)
    pending = incoming.withColumn("_src", rank_change)
    both = stored.unionByName(pending)
    if versioned:
        order = [F.col(ID), F.col("_src"), F.col(TS)]
    else:
        order = [F.col("_src"), F.col(ID), F.col(TS)]
    merged = latest_per_key(both, keys, order)
    return merged.select(*columns)


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite each changed key with its newest change, whatever version is stored."""
    return merge_changes(target, changes, keys, versioned=False)


def append_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert-only mode: every non-before-image change becomes a new target row."""
    rows = _as_target_rows(drop_before_images(changes), target.columns)
    return target.unionByName(rows)


def newer_than_stored(compacted: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compacted changes that are new keys or newer than the stored version."""
    stored = target.groupBy(*keys).agg(F.max(ID).alias("_stored_id"))
    joined = compacted.join(stored, list(keys), "left")
    keep = F.col("_stored_id").isNull() | (F.col(ID) > F.col("_stored_id"))
    return joined.where(keep).drop("_stored_id")


def merge_split(data: DataFrame, ledger: DataFrame, changes: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Apply changes to a plain data table (hard deletes) and a version ledger.

    ``data`` holds only business columns of live rows; ``ledger`` holds keys,
    ``ums_id_``, ``ums_ts_`` and ``ums_active_``. A change applies when its key
    is absent from the ledger or its version is strictly greater. Returns the
    new ``(data, ledger)``.
    """
    compacted = compact(changes, keys)
    decided = compacted.join(
        ledger.select(*keys, F.col(ID).alias("_ledger_id")), list(keys), "left"
    ).where(F.col("_ledger_id").isNull() | (F.col(ID) > F.col("_ledger_id")))
    applied = decided.drop("_ledger_id")
    applied_keys = applied.select(*keys)
    new_ledger = ledger.join(applied_keys, list(keys), "left_anti").unionByName(
        applied.select(*keys, ID, TS, active_flag().alias(ACTIVE))
    )
    upserts = applied.where(~op_is(DELETE)).select(*data.columns)
    new_data = data.join(applied_keys, list(keys), "left_anti").unionByName(upserts)
    return new_data, new_ledger


def pair_before_after(changes: DataFrame, columns: Sequence[str], id_col: str = ID) -> DataFrame:
    """Attach each update's before-image values as ``ums_b_<col>`` columns.

    Identical repeated rows count once. Insert and delete rows get NULL old
    values; updates without a before-image are dropped; before-images are
    not output. Pairing is by version across the whole input.
    """
    # Repeats are removed first: the distinct aggregate combines copies
    # map-side, so even a row repeated a million times adds one row per task
    # to the shuffle, and the pairing join then sees small version groups.
    distinct = changes.dropDuplicates()
    before = distinct.where(op_is(BEFORE)).select(
        F.col(id_col).alias("_b_id"), *[F.col(c).alias(f"ums_b_{c}") for c in columns]
    )
    updates = distinct.where(op_is("u")).join(before, F.col(id_col) == F.col("_b_id"), "inner").drop("_b_id")
    others = distinct.where(F.lower(F.col(OP)).isin("i", "d"))
    for c in columns:
        others = others.withColumn(f"ums_b_{c}", F.lit(None).cast(distinct.schema[c].dataType))
    return updates.unionByName(others)


def edit_table(df: DataFrame, where: Column, assign: dict[str, Column], delete_where: Column | None = None) -> DataFrame:
    """Bulk update-where then delete-where with SQL three-valued logic.

    An update applies only where its predicate is true; a row is deleted only
    where the delete predicate is true (rows where it is NULL stay).
    """
    hit = F.coalesce(where, F.lit(False))
    out = df.select(*[F.when(hit, assign[c]).otherwise(F.col(c)).alias(c) if c in assign else F.col(c) for c in df.columns])
    if delete_where is not None:
        out = out.where(~F.coalesce(delete_where, F.lit(False)))
    return out

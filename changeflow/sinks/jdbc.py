"""Relational targets: staged, version-guarded merges over JDBC.

Compacted changes are written to a staging table with Spark's JDBC writer
(``batchsize`` rows per round trip, one connection per partition), then one
``MERGE`` statement applies them with the guard ``new.ums_id_ >
stored.ums_id_``. Because the guard is in the statement, a retried batch
changes nothing. Key columns are never updated; deletes are stored as rows
with ``ums_active_ = 0``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.model import ID, TS
from changeflow.operators import changes as ch


def guarded_merge_result(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table content a guarded merge produces, evaluated in Spark."""
    return ch.merge_changes(target, changes, keys)


def guarded_merge_staged(target: DataFrame, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table content after merging staged rows (one per key, with ``ums_active_``).

    A staged row replaces the stored one only when its version is strictly
    greater; absent keys are inserted; stored rows win version ties.
    """
    both = target.withColumn("_src", F.lit(1)).unionByName(staged.select(*target.columns).withColumn("_src", F.lit(0)))
    merged = ch.latest_per_key(both, keys, [F.col(ID), F.col("_src"), F.col(TS)])
    return merged.select(*target.columns)


def merge_statement(table: str, staging: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """Standard SQL ``MERGE`` applying staged rows newer than the stored version."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    names = ", ".join(columns)
    values = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {table} t USING {staging} s ON ({on}) "
        f"WHEN MATCHED AND s.{ID} > t.{ID} THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})"
    )


def _execute(spark: SparkSession, url: str, properties: dict, statement: str) -> None:
    """Run one statement in its own transaction on the driver's JDBC connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        conn.commit()
    finally:
        conn.close()


def write_jdbc_merge(changes: DataFrame, url: str, table: str, keys: Sequence[str], batch_id: int,
                     properties: dict | None = None, batch_size: int = 1000) -> None:
    """Stage compacted changes and merge them into ``table`` with the version guard."""
    props = dict(properties or {})
    compacted = ch.mark_active(ch.compact(changes, keys))
    columns = compacted.columns
    # A new staging table per attempt: nothing that exists is replaced, and
    # the guarded merge makes a repeated attempt harmless.
    staging = f"{table}_stage_{batch_id}_{uuid.uuid4().hex[:8]}"
    (compacted.write.mode("errorifexists").option("batchsize", batch_size)
     .jdbc(url, staging, properties=props))
    _execute(changes.sparkSession, url, props, merge_statement(table, staging, keys, columns))


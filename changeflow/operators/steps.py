"""Flow steps: SQL over the current rows, projections, checks and user code.

A step is any ``DataFrame -> DataFrame`` function, so a flow or replay job
chains steps with ``DataFrame.transform`` into one Catalyst plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.model import SYSTEM_COLUMNS

Step = Callable[[DataFrame], DataFrame]

# Stands for the event time, version and op columns in the text of a SQL step.
SYSTEM_PLACEHOLDER = "{system_columns}"


def sql_step(df: DataFrame, sql: str, view: str, carry_system: bool = True, system_columns: Sequence[str] = SYSTEM_COLUMNS) -> DataFrame:
    """Run Spark SQL over ``df`` exposed as ``view``.

    ``{system_columns}`` in a select list stands for the system columns, which
    later merge steps need. A result without them raises; a step that groups
    rows or feeds no merge sets ``carry_system=False``.
    """
    df.createOrReplaceTempView(view)
    result = df.sparkSession.sql(sql.replace(SYSTEM_PLACEHOLDER, ", ".join(system_columns)))
    gone = [c for c in system_columns if c not in result.columns]
    if carry_system and gone:
        raise ValueError(f"SQL step lacks system columns {gone}: select {SYSTEM_PLACEHOLDER}, or set carry_system=False")
    return result


def project_output(df: DataFrame, fields: Sequence[str | tuple[str, str]], keep: Sequence[str] = SYSTEM_COLUMNS) -> DataFrame:
    """Select and rename output fields, always keeping event time, version and op.

    ``fields`` items are a name or ``(name, output_name)``. Naming a field the
    input lacks raises before any row is written.
    """
    pairs = [(f, f) if isinstance(f, str) else f for f in fields]
    missing = [name for name, _ in pairs if name not in df.columns] + [k for k in keep if k not in df.columns]
    if missing:
        raise ValueError(f"output fields not in the input: {missing}")
    kept = [F.col(k) for k in keep if k not in {n for n, _ in pairs}]
    return df.select(*kept, *[F.col(n).alias(o) for n, o in pairs])


def present(col: str) -> Column:
    """Neither NULL nor the empty string."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def check_required(columns: Sequence[str], rule: str = "and") -> Column:
    """Completeness flag: all (``and``) or any (``or``) columns present."""
    flags = [present(c) for c in columns]
    out = flags[0]
    for f in flags[1:]:
        out = (out & f) if rule == "and" else (out | f)
    return out


def run_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply steps in order."""
    for step in steps:
        df = df.transform(step)
    return df


def register_function(spark: SparkSession, name: str, fn, return_type) -> None:
    """Register (or replace) a scalar function usable by name in SQL steps.

    ``fn`` may be a plain Python function or a ``pandas_udf``; vectorised
    pandas UDFs are preferred since they exchange Arrow batches.
    """
    if getattr(fn, "evalType", None) is not None:
        spark.udf.register(name, fn)
    else:
        spark.udf.register(name, fn, return_type)

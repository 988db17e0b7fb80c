"""User extension points: registered functions, custom steps and custom sinks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from changeflow.model import ID, OP, TS
from changeflow.operators import changes as ch
from changeflow.operators import steps
from changeflow.plans.config import changes
from changeflow.session import prepare, run_folder
from changeflow.sinks import tables
from changeflow.streaming import sources
from changeflow.plans.streams import ACCOUNT_CHANGES_SCHEMA

# Balance bands used by the registered function below: upper bounds and names.
BALANCE_BANDS = [(1_000, "small"), (10_000, "medium"), (100_000, "large")]


@pandas_udf(T.StringType())
def balance_band(balance: pd.Series) -> pd.Series:
    """Name of the balance band of each value (vectorised; NULL stays NULL)."""
    values = pd.to_numeric(balance, errors="coerce").astype("float64")
    out = pd.Series(["huge"] * len(values), index=values.index, dtype="object")
    for bound, name in reversed(BALANCE_BANDS):
        out[values < bound] = name
    out[values.isna()] = None
    return out


def registered_function_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """A SQL step calling a user-registered scalar function, replaceable by name."""
    steps.register_function(prepare(spark), "balance_band", balance_band, None)
    rows = ch.drop_before_images(changes(spark, data_dir))
    sql = "SELECT {system_columns}, account_id, balance, balance_band(balance) AS band FROM account"
    return steps.sql_step(rows, sql, "account")


def days_open(df: DataFrame) -> DataFrame:
    """Example user transform: days between opening and the change's event date."""
    return df.withColumn("days_open", F.datediff(F.to_date(TS), F.col("opened_on")))


def custom_transform_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user transform placed between the built-in steps of a replay job."""
    flow_steps = [
        ch.drop_before_images,
        days_open,
        lambda df: steps.project_output(df, ["account_id", "status", "days_open"]),
    ]
    return steps.run_steps(changes(spark, data_dir), flow_steps)


SINK_SCHEMA = "batch_id bigint, status string, ums_op_ string, changes bigint, max_ts timestamp"


def status_counts_sink(root: str):
    """A user sink: per-batch change counts by status and op, appended to ``root``."""

    def sink(rows: DataFrame, batch_id: int) -> None:
        summary = rows.groupBy("status", F.lower(OP).alias(OP)).agg(
            F.count(F.lit(1)).alias("changes"), F.max(TS).alias("max_ts")
        ).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "status", OP, "changes", "max_ts")
        tables.write_part(summary, root, batch_id)

    return sink


def custom_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """A flow over the change stream whose sink is a user function called per micro-batch."""
    root = run_folder(spark, "custom_sink")
    sink = status_counts_sink(f"{root}/output")
    stream = sources.file_stream(prepare(spark), data_dir, "account_changes.parquet", ACCOUNT_CHANGES_SCHEMA)
    shaped = ch.drop_before_images(stream).select(ID, TS, OP, "account_id", "status")
    query = (shaped.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return tables.read_parts(spark, f"{root}/output", SINK_SCHEMA)

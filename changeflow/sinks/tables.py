"""Writing tables so that retries are harmless.

Plain Parquet has no atomic overwrite or ``MERGE``. A table that is rewritten
(current state, ledgers, held rows) is therefore kept as numbered versions,
and an append-only table as numbered parts, one per micro-batch or run:
``<root>/group=<thousands>/v=<number>.<attempt>/``. Each attempt writes a new folder, so
nothing is ever deleted or overwritten; a folder counts once Spark's commit
protocol has written its ``_SUCCESS`` marker. Readers take the newest complete
version (or one complete attempt per part), and a retried batch whose number
is already complete is skipped, since its content is deterministic. Numbers
are grouped by thousands, so finding recent ones lists no older folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

VERSION = "v="
PART = "batch="
GROUP_NUMBERS = 1000


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    _, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def _group(root: str, number: int) -> str:
    return f"{root}/group={number // GROUP_NUMBERS:06d}"


def _attempts(spark: SparkSession, group: str, prefix: str) -> dict[int, list[str]]:
    """Folders per number in one group, committed or not."""
    found: dict[int, list[str]] = {}
    for name in child_dirs(spark, group):
        if name.startswith(prefix):
            found.setdefault(int(name[len(prefix):].split(".", 1)[0]), []).append(f"{group}/{name}")
    return found


def _groups(spark: SparkSession, root: str, after: int | None = None) -> list[str]:
    """Group folders in ascending order, without those whose numbers all lie up to ``after``."""
    first = _group(root, after + 1) if after is not None else ""
    names = sorted(name for name in child_dirs(spark, root) if name.startswith("group="))
    return [f"{root}/{name}" for name in names if f"{root}/{name}" >= first]


def _committed(spark: SparkSession, folders: list[str]) -> str | None:
    """The first of a number's folders that Spark has completed."""
    for folder in sorted(folders):
        _, marker, fs = _fs(spark, f"{folder}/_SUCCESS")
        if fs.exists(marker):
            return folder
    return None


def complete_attempts(spark: SparkSession, root: str, prefix: str = VERSION, after: int | None = None,
                      upto: int | None = None) -> dict[int, str]:
    """Number to folder of one committed attempt per number under ``root``.

    Only numbers above ``after`` and up to ``upto`` are looked at, so a
    reader that knows its base does not check what the base covers.
    """
    found = {}
    for group in _groups(spark, root, after):
        for number, folders in _attempts(spark, group, prefix).items():
            if (after is None or number > after) and (upto is None or number <= upto):
                folder = _committed(spark, folders)
                if folder:
                    found[number] = folder
    return found


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """The newest committed version (number, folder), optionally below ``before``."""
    for group in reversed(_groups(spark, root)):
        for number, folders in sorted(_attempts(spark, group, VERSION).items(), reverse=True):
            folder = _committed(spark, folders) if before is None or number < before else None
            if folder:
                return number, folder
    return None


def read_version(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """The newest committed version (below ``before``), or an empty table of ``schema``."""
    found = latest_version(spark, root, before)
    if found is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(found[1])


def committed_part(spark: SparkSession, root: str, number: int, prefix: str = PART) -> str | None:
    """Folder of part ``number`` if it is committed."""
    return _committed(spark, _attempts(spark, _group(root, number), prefix).get(number, []))


def _write_attempt(df: DataFrame, root: str, prefix: str, number: int, partition_by: Sequence[str] = ()) -> str:
    existing = committed_part(df.sparkSession, root, number, prefix)
    if existing is not None:
        return existing
    path = f"{_group(root, number)}/{prefix}{number:012d}.{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` unless that version is already committed."""
    return _write_attempt(df, root, VERSION, version)


def write_part(df: DataFrame, root: str, number: int, partition_by: Sequence[str] = ()) -> str:
    """Append ``df`` as part ``number`` (a micro-batch id) unless already committed."""
    return _write_attempt(df, root, PART, number, partition_by)


def read_parts(spark: SparkSession, root: str, schema, after: int | None = None, upto: int | None = None) -> DataFrame:
    """Committed parts under ``root`` in the given range, one attempt each, or an empty table."""
    paths = [p for _, p in sorted(complete_attempts(spark, root, PART, after, upto).items())]
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*empty.columns) if paths else empty


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a job's output to a new folder; fails if the folder exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path

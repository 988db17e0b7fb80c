"""Namespace subscriptions and message routing.

Subscriptions are a few globs in the code, so each becomes one comparison or
regular expression. Route tables may have any length: they are joined to the
messages by the name parts that a route spells out before its first ``*``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.sources.envelope import namespace_prefix


def glob_regex(pattern: str) -> str:
    """Anchored regular expression for a glob in which ``*`` spans any text, dots included."""
    return "^" + ".*".join(re.escape(part) for part in pattern.lower().split("*")) + "$"


def glob_match(column: Column, pattern: str) -> Column:
    """Whole-text glob match (exact comparison when there is no ``*``)."""
    if "*" not in pattern:
        return column == F.lit(pattern.lower())
    return column.rlike(glob_regex(pattern))


def count_matching(column: Column, patterns: Sequence[str]) -> Column:
    """Number of patterns that match the column."""
    total = F.lit(0)
    for p in patterns:
        total = total + F.coalesce(glob_match(column, p), F.lit(False)).cast("int")
    return total


def spelled_out(pattern: Column) -> Column:
    """The dot-separated parts of a glob before its first part with a ``*``; all of a glob without one."""
    before = F.substring_index(pattern, "*", 1)
    return F.when(before == pattern, pattern).otherwise(F.regexp_replace(before, r"\.?[^.]*$", ""))


def leading_parts(name: Column) -> Column:
    """Every run of parts that a name begins with, from none to all of them."""
    parts = F.split(name, r"\.")
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), ".")))


def route_messages(routed: DataFrame, routes: DataFrame, rename_body: bool = True) -> DataFrame:
    """One row per message and matching route.

    ``routed`` has ``protocol``, ``namespace``, ``salt`` and the raw
    ``msg_value``; ``routes`` rows have ``route_id``, ``source_namespace``
    (four parts, ``*`` allowed), ``target_topic`` and ``target_namespace``.
    The new key is ``<protocol>.<target namespace>`` plus the original salt;
    the body keeps everything but ``schema.namespace``, and that as well
    without ``rename_body``, for bodies that name no table.
    """
    pattern = F.lower("source_namespace")
    regex = F.concat(F.lit(r"^\Q"), F.replace(pattern, F.lit("*"), F.lit(r"\E.*\Q")), F.lit(r"\E$"))
    known = routes.select(
        spelled_out(pattern).alias("_parts"), regex.alias("_regex"),
        F.struct(F.col("route_id").cast("int").alias("route_id"), "target_topic", "target_namespace").alias("_route"))
    named = routed.withColumn("_name", namespace_prefix(F.col("namespace")))
    exploded = named.withColumn("_parts", F.explode(leading_parts(F.col("_name")))).join(
        known, "_parts").where("_name RLIKE _regex").drop("_name", "_parts", "_regex")
    target = F.col("_route.target_namespace")
    out_key = F.concat(
        F.col("protocol"), F.lit("."), target,
        F.when(F.col("salt").isNotNull(), F.concat(F.lit("..."), F.col("salt"))).otherwise(F.lit("")),
    )
    # The namespace directly inside the schema object; any other key of that name stays.
    text = r'"(?:[^"\\]|\\.)*+"'
    namespace_field = rf'("schema"\s*:\s*\{{(?:(?!"namespace"\s*:)(?:[^"{{}}\[\]]|{text}|\[(?:[^"\]]|{text})*+\]))*+"namespace"\s*:\s*){text}'
    out_value = F.col("msg_value") if not rename_body else F.regexp_replace(
        F.col("msg_value"), F.lit(namespace_field),
        F.concat(F.lit("$1\""), F.regexp_replace(target, r"([\\$])", r"\\$1"), F.lit("\"")),
    )
    return exploded.select(
        "*",
        F.col("_route.route_id").alias("route_id"),
        F.col("_route.target_topic").alias("out_topic"),
        out_key.alias("out_key"),
        out_value.alias("out_value"),
    ).drop("_route")


def match_namespaces(routed: DataFrame, globs: Sequence[str]) -> DataFrame:
    """Records whose (lower-cased) namespace matches any of the globs."""
    return routed.where(count_matching(F.col("namespace"), globs) > 0)

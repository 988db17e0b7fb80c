"""Stock Spark writers for shaped rows: topics, folders and databases.

Connectors that are not on the classpath (Kafka, search, document and
wide-column stores) are reached through Spark's data source API by name;
offline the same rows go to a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeflow.sinks import tables


def write_messages(messages: DataFrame, topic: str | None = None, servers: str | None = None,
                   folder: str | None = None) -> str:
    """Publish ``(msg_key, msg_value)`` rows to a Kafka topic, or to a new folder offline."""
    rows = messages.selectExpr("msg_key AS key", "msg_value AS value")
    if servers and topic:
        rows.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        return f"kafka:{topic}"
    if folder is None:
        raise ValueError("give a topic and servers, or a folder")
    return tables.write_new(rows, folder)


def write_with_connector(rows: DataFrame, source: str, options: dict[str, str], mode: str = "append") -> None:
    """Write shaped rows through a Spark connector by name (for example ``org.elasticsearch.spark.sql``)."""
    rows.write.format(source).options(**options).mode(mode).save()


def write_jdbc_rows(rows: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000,
                    mode: str = "append") -> None:
    """Insert rows with Spark's JDBC writer, ``batch_size`` rows per round trip."""
    rows.write.mode(mode).option("batchsize", batch_size).jdbc(url, table, properties=properties)

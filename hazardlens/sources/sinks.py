"""Writers: results, the message topic, and folders replaced partition by partition.

``append_results`` and ``publish_messages`` pass options through to any
installed connector (JDBC, Kafka, a warehouse connector) and default to
Parquet folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_results(results: DataFrame, target: str, *, fmt: str = "parquet",
                   options: dict[str, str] | None = None, partition_by: list[str] | None = None) -> None:
    """Append result rows to the results table."""
    writer = results.write.format(fmt).mode("append").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt in ("jdbc",) or "dbtable" in (options or {}):
        writer.save()
    else:
        writer.save(target)


def publish_messages(messages: DataFrame, target: str, *, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> int:
    """Append one message per row to the topic and return how many were sent.

    ``messages`` carries a binary ``value``.  For ``fmt='kafka'``, ``target``
    is the topic name and the producer retries three times; otherwise the
    rows are appended to a stored topic folder.  The messages are stored
    before they are sent, so the count is that of what goes out.  (An observed
    count would need no copy, but leaves the session unfit to ship classifiers
    trained in it.)
    """
    stored = messages.checkpoint()
    if fmt == "kafka":
        (stored.select("value").write.format("kafka").option("topic", target)
         .option("kafka.retries", "3").options(**(options or {})).save())
    else:
        stored.write.format(fmt).mode("append").options(**(options or {})).save(target)
    return stored.count()


def overwrite_partitions(df: DataFrame, target: str, partition_by: list[str], *, fmt: str = "parquet",
                         options: dict[str, str] | None = None) -> None:
    """Replace only the partitions present in ``df``; other partitions stay."""
    (df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**(options or {})).partitionBy(*partition_by).save(target))


def replace_table(df: DataFrame, target: str) -> None:
    """Make ``df``, which must not read ``target``, the whole content of the table there."""
    df.write.mode("overwrite").parquet(target)


def replace_partition(df: DataFrame, target: str, column: str, value: str) -> None:
    """Make ``df`` the whole content of one partition of ``target``, also when it has no rows."""
    df.drop(column).write.mode("overwrite").parquet(f"{target}/{column}={value}")

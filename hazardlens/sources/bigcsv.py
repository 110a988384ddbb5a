"""One large CSV file read by many tasks, whose quoted fields may hold line breaks.

Spark can cut a file at line ends, but not tell whether a line end lies inside
a quoted field.  That depends on the number of quotes before it: each block of
the file counts its own, the counts are summed over the blocks, and every line
then knows whether it begins a record.  Lines of one record are joined again,
also across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

from hazardlens.functions.csvtext import split_records
from hazardlens.functions.pieces import in_pieces


@arrow_udf(ArrayType(StringType()))
def _fields(record: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for records in in_pieces(record):
        yield pa.array([(split_records(r + "\n")[0] or [[""]])[0] for r in records], pa.list_(pa.string()))


def read_large_csv(spark: SparkSession, path: str) -> DataFrame:
    """(record, fields) of every data record of a CSV file with a header; ``record`` counts from 1.

    Fields come exactly as written, an empty one as the empty string.  How the file is cut into blocks
    (``spark.sql.files.maxPartitionBytes``) doesn't change the result.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.input_file_block_start().alias("block"), F.monotonically_increasing_id().alias("line"), "value",
        F.regexp_count("value", F.lit('"')).alias("quotes"))
    before = lambda c, *keys: F.coalesce(F.sum(c).over(
        Window.partitionBy(*keys).orderBy("block" if not keys else "line").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Quotes before a line within its block, and lines that begin records if the block begins outside (even) or inside quotes.
    lines = lines.withColumn("seen", before("quotes", "block"))
    even = (F.col("seen") % 2 == 0).cast("long")
    blocks = (lines.groupBy("block").agg(F.sum("quotes").alias("quotes"), F.sum(even).alias("outside"), F.sum(1 - even).alias("inside"))
              .withColumn("odd", before("quotes") % 2).withColumn("begun", F.when(F.col("odd") == 0, F.col("outside")).otherwise(F.col("inside")))
              .select("block", "odd", before("begun").alias("earlier")))
    begins = ((F.col("seen") + F.col("odd")) % 2 == 0).cast("long")
    running = Window.partitionBy("block").orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = lines.join(blocks, "block").withColumn("record", F.col("earlier") + F.sum(begins).over(running) - 1)
    whole = (numbered.filter("record > 0").groupBy("record")
             .agg(F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines")))
    return whole.select("record", _fields(F.array_join(F.transform("lines", lambda x: x["value"]), "\n")).alias("fields"))

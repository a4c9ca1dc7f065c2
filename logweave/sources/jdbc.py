"""Relational databases over JDBC: partitioned reads and batched writes.

Reads can be split on a numeric column into ``num_partitions`` ranges read
in parallel; writes go through Spark's JDBC writer, one connection per task
and ``batch_size`` rows per round trip, never a connection per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.relational import join_on_keys
from logweave.plans.students import good_students


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    push_down_predicate: bool = True,
) -> DataFrame:
    """Read ``table``; filters and projections are pushed to the database."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("pushDownPredicate", str(push_down_predicate).lower())
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_size: int = 1000,
    properties: dict[str, str] | None = None,
) -> None:
    """Insert ``df`` into ``table`` in batches of ``batch_size`` rows per task."""
    writer = (
        df.write.format("jdbc").mode(mode)
        .option("url", url).option("dbtable", table).option("batchsize", batch_size)
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def good_students_jdbc(
    spark: SparkSession,
    url: str,
    infos_table: str = "student_infos",
    scores_table: str = "student_scores",
    out_table: str = "good_students_infos",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Join infos and scores read over JDBC, keep scores >= 80, insert the rows back."""
    infos = read_jdbc(spark, url, infos_table, properties)
    scores = read_jdbc(spark, url, scores_table, properties)
    write_jdbc(good_students(infos, scores), url, out_table, properties=properties)
    return read_jdbc(spark, url, out_table, properties)


class JdbcSnapshotSink:
    """``foreachBatch`` sink writing each batch's snapshot to ``table`` with its batch id.

    The tasks write their parts side by side.  A batch may be tried again after
    some of them have committed: rows that the database already has for this
    batch id are left out then, so none is missing or there twice.
    """

    def __init__(self, url: str, table: str, properties: dict[str, str] | None = None):
        self.url = url
        self.table = table
        self.properties = properties or {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        table = read_jdbc(batch.sparkSession, self.url, self.table, self.properties)
        written = table.where(F.col("batch_id") == F.lit(batch_id))
        rows = join_on_keys(rows, written, rows.columns, how="left_anti", null_safe=True)
        write_jdbc(rows, self.url, self.table, properties=self.properties)

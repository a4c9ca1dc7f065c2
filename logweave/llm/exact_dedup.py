"""Exact duplicates by a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by the
text's digest.  New documents are reduced to digests, a sort-merge anti-join
removes the digests that the index already has, and the others are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import checkpoint_dir, scratch_path
from logweave.sources.tables import read_table

BUCKETS = 64

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalized(text: Column) -> Column:
    """The text with A to Z in lower case and all else unchanged; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # Of an ASCII text, lower() changes A to Z only, and much faster.
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def digest(text: Column) -> Column:
    """SHA-256 of the normalised text, as 32 bytes."""
    return F.unhex(F.sha2(normalized(text), 256))


class DigestIndex:
    """The texts seen so far, one row each.

    Columns: ``digest``, ``keep_id`` (the document that stays), ``group_size``
    (how many documents had the text in the batch that brought it) and
    ``batch``.  The table ``name``, with its files in ``path``, is made when it is
    first used and can be added to by later sessions.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = BUCKETS):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets

    def rows(self) -> DataFrame:
        """The index as plain files: joins with it may then split texts with very many copies."""
        return self.spark.read.schema(self.spark.table(self.name).schema).parquet(self.path)

    def add(self, digests: DataFrame, batch: str | None = None) -> str:
        """Append the texts of ``digests`` (``id``, ``digest``) that are new; returns the batch's name.

        Of equal new texts the largest id stays; a null id stays only where no other has the text.
        A job that may be retried names its ``batch``: added again, the batch keeps the
        texts it brought before, and only what is missing is appended.
        """
        batch = batch or uuid.uuid4().hex
        texts = digests.groupBy("digest").agg(
            F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).withColumn("batch", F.lit(batch))
        if not self.spark.catalog.tableExists(self.name):
            self._append(self.spark.createDataFrame([], texts.schema))
        known = self.spark.table(self.name).select("digest").hint("merge")
        self._append(texts.join(known, "digest", "left_anti"))
        return batch

    def _append(self, texts: DataFrame) -> None:
        # Dealt by bucket, each bucket gets one file, however many partitions there are.
        (
            texts.repartition(self.buckets, F.pmod(F.hash("digest"), F.lit(self.buckets)))
            .write.bucketBy(self.buckets, "digest").sortBy("digest").mode("append")
            .option("path", self.path).saveAsTable(self.name, format="parquet")
        )


def temporary_index(spark: SparkSession) -> DigestIndex:
    """An empty index of its own in the session's shared folder."""
    path = scratch_path(spark, "digests")
    return DigestIndex(spark, f"digests_{path.rpartition('-')[2]}", path)


def mark_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                    text_col: str = "text", batch: str | None = None) -> DataFrame:
    """Add ``docs`` to ``index``; ``(id, digest, keep_id, group_size, kept)`` for every row.

    ``kept`` is true for one row of each text that the index did not have.
    Of repeated rows with the id that stays, one is kept.  ``keep_id`` is the
    document that stays, from an earlier batch if that had the text.  Where the
    result may be lost before it is written, name the ``batch``: marked again under
    that name, the same documents are kept.
    """
    checkpoint_dir(docs.sparkSession)
    repeats = Window.partitionBy("id", "digest").orderBy("id")
    digests = (
        docs.select(F.col(id_col).alias("id"), digest(F.col(text_col)).alias("digest"))
        .withColumn("first", F.row_number().over(repeats) == 1).checkpoint()
    )
    batch = index.add(digests.select("id", "digest"), batch)
    return digests.join(index.rows(), "digest").select(
        "id", "digest", "keep_id", "group_size",
        (F.col("first") & (F.col("batch") == batch) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
    )


def drop_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                    text_col: str = "text", batch: str | None = None) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_duplicates` keeps, all columns unchanged."""
    stay = mark_duplicates(docs, index, id_col, text_col, batch).where("kept").select("id", "digest")
    # The row travels as one column, whatever its columns are called.
    rows = docs.select(F.struct("*").alias("row"), digest(F.col(text_col)).alias("text_digest"))
    found = rows.join(stay, (F.col("text_digest") == F.col("digest"))
                      & F.col(f"row.`{id_col}`").eqNullSafe(F.col("id")))
    return found.dropDuplicates(["digest", "id"]).select("row.*")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    marked = mark_duplicates(read_table(spark, tables_dir, "documents"), temporary_index(spark))
    return marked.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))

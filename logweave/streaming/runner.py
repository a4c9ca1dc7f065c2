"""Starting stream queries and the per-batch changelog sink."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint.

    ``trigger=None`` processes everything available now and stops (the
    mode for catching up on a finite input or a backlog); otherwise it is a
    processing-time interval such as ``"10 seconds"``.  A query restarted
    with the same checkpoint resumes after the last committed batch.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(
        processingTime=trigger
    )
    return writer.start()


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run an available-now query to the end of its current input."""
    query = start(writer, checkpoint)
    query.awaitTermination()


def window_columns(window: str = "window") -> list:
    """``window_start`` and ``window_end`` from a ``window()`` struct column."""
    return [
        F.col(f"{window}.start").alias("window_start"),
        F.col(f"{window}.end").alias("window_end"),
    ]


class Changelog:
    """A folder of per-batch outputs, ``<path>/batch_id=<n>/``.

    ``write_batch`` is a ``foreachBatch`` function: it overwrites the
    folder of its batch id, so a retried batch replaces its own rows.
    ``latest`` keeps the newest row per key (``max_by`` on the batch id,
    combined per task before the shuffle).
    """

    def __init__(self, path: str, schema: StructType):
        self.path = path.rstrip("/")
        self.schema = schema
        self.query: StreamingQuery | None = None

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def initialize(self, spark: SparkSession) -> None:
        """Write an empty batch ``-1`` so the folder is readable before any batch."""
        empty = spark.range(0, numPartitions=1).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        )
        empty.write.mode("overwrite").parquet(f"{self.path}/batch_id=-1")

    def read(self, spark: SparkSession) -> DataFrame:
        with_batch = StructType(self.schema.fields + [StructField("batch_id", LongType())])
        return spark.read.schema(with_batch).parquet(self.path)

    def _snapshot_root(self) -> str:
        # A leading underscore keeps snapshots out of the batch folder listing.
        return f"{self.path}/_snapshots"

    def _newest_snapshot(self, spark: SparkSession) -> int | None:
        with_upto = StructType(self.schema.fields + [StructField("upto", LongType())])
        folder = spark._jvm.org.apache.hadoop.fs.Path(self._snapshot_root())
        if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
            return None
        snaps = spark.read.schema(with_upto).parquet(self._snapshot_root())
        return snaps.select(F.max("upto")).first()[0]

    def _newest_of(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in keys]
        # A key occurs at most once per batch, so one max_by per column picks
        # the same (newest) row for every column, and each stays a primitive
        # aggregate that Spark combines in a hash table before the shuffle.
        newest = rows.groupBy(*keys).agg(
            *[F.max_by(F.col(c), F.col("batch_id")).alias(c) for c in values]
        )
        return newest.select(*self.schema.fieldNames())

    def latest(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """The newest row per key: the newest snapshot plus the batches after it.

        Batch folders up to the snapshot are pruned by their ``batch_id``
        and never read.
        """
        upto = self._newest_snapshot(spark)
        rows = self.read(spark)
        if upto is None:
            return self._newest_of(rows, keys)
        snapshot = spark.read.schema(self.schema).parquet(f"{self._snapshot_root()}/upto={upto}")
        later = rows.where(F.col("batch_id") > F.lit(upto))
        combined = snapshot.withColumn("batch_id", F.lit(upto).cast("long")).unionByName(later)
        return self._newest_of(combined, keys)

    def compact(self, spark: SparkSession, keys: Sequence[str]) -> int | None:
        """Fold every batch written so far into a new snapshot; returns its batch id.

        Later reads start from the snapshot, so the work of :meth:`latest`
        stays proportional to the live keys plus the batches since the last
        compaction, however long the stream has run.  Batch folders are left
        in place; they can be removed once a snapshot covers them.
        """
        previous = self._newest_snapshot(spark)
        upto = self.read(spark).select(F.max("batch_id")).first()[0]
        if upto is None or upto < 0 or upto == previous:
            return previous
        rows = self.read(spark).where(F.col("batch_id") <= F.lit(upto))
        if previous is not None:
            snapshot = spark.read.schema(self.schema).parquet(
                f"{self._snapshot_root()}/upto={previous}"
            ).withColumn("batch_id", F.lit(previous).cast("long"))
            rows = snapshot.unionByName(rows.where(F.col("batch_id") > F.lit(previous)))
        self._newest_of(rows, keys).write.mode("overwrite").parquet(
            f"{self._snapshot_root()}/upto={upto}"
        )
        return upto


def run_changelog(
    updates: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
    wait: bool = True,
) -> Changelog:
    """Stream the update-mode rows of ``updates`` into a :class:`Changelog`.

    With ``wait`` the call returns once an available-now run has caught up
    (or, with a processing-time ``trigger``, when the query stops); without
    it the running query is ``changelog.query``.
    """
    log = Changelog(path, updates.schema)
    log.initialize(updates.sparkSession)
    writer = updates.writeStream.outputMode("update").foreachBatch(log.write_batch)
    log.query = start(writer, checkpoint, trigger)
    if wait:
        log.query.awaitTermination()
    return log


Deliver = Callable[[DataFrame, int], None]


def print_rows(rows: DataFrame, batch_id: int) -> None:
    """Deliver a batch's results to the console."""
    print(f"Batch {batch_id}")
    rows.show(truncate=False)


class BatchTables:
    """A table per micro-batch, merged in tiers so that few folders hold any number of batches.

    Batch n is written to ``<path>/batch_id=<n>/``.  Whenever ``FAN`` batches are
    complete, ``merge`` makes one table of them, and of ``FAN`` such tables one of
    the next tier; ``merge`` must give the same whether rows are merged at once or
    step by step.  Readers name the folders they need and never list all.

    A tier is merged before the first batch after it is written, from batches that
    no longer change.  A job stopped meanwhile merges again when that batch is
    retried, and readers never see half a table.  Folders are never removed, as a
    reader may still use them.
    """

    FAN = 8

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.path, self.merge = path.rstrip("/"), merge

    def folder(self, first: int, size: int = 1) -> str:
        return f"{self.path}/batch_id={first}" if size == 1 else f"{self.path}/_merged/{first}-{first + size - 1}"

    def folders(self, upto: int) -> list[str]:
        """The fewest folders that hold all batches up to ``upto``."""
        found, first = [self.folder(-1)], 0
        while first < upto:
            size = 1
            while first + size * self.FAN <= upto and first % (size * self.FAN) == 0:
                size *= self.FAN
            found.append(self.folder(first, size))
            first += size
        return found if upto < 0 else [*found, self.folder(upto)]

    def initialize(self, empty: DataFrame) -> None:
        """Write an empty batch ``-1``, so that there is a table before any batch."""
        self.schema = empty.schema
        empty.write.mode("overwrite").parquet(self.folder(-1))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch; a retried one replaces its own rows."""
        spark, size = rows.sparkSession, self.FAN
        while batch_id and batch_id % size == 0:
            first, step = batch_id - size, size // self.FAN
            if not _complete(spark, self.folder(first, size)):
                parts = [self.folder(first + n * step, step) for n in range(self.FAN)]
                merged = self.merge(spark.read.schema(rows.schema).parquet(*parts))
                merged.write.mode("overwrite").parquet(self.folder(first, size))
            size *= self.FAN
        rows.write.mode("overwrite").parquet(self.folder(batch_id))

    def newest(self, spark: SparkSession) -> int:
        """The last batch that is complete, -1 if none is; batches are numbered without gaps."""
        step = 1
        while _complete(spark, self.folder(step - 1)):
            step *= 2
        low, high = step // 2 - 1, step - 1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if _complete(spark, self.folder(middle)) else (low, middle)
        return low

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The rows of all batches up to ``upto``, by default the newest, not merged with each other."""
        upto = self.newest(spark) if upto is None else upto
        return spark.read.schema(spark.read.parquet(self.folder(-1)).schema).parquet(*self.folders(upto))


def _complete(spark: SparkSession, folder: str) -> bool:
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


class WindowSums:
    """Sums per window and key over a stream, kept as the sums of each micro-batch.

    A batch is summed on its own and written to :class:`BatchTables` in ``path``;
    reading adds the batches up.  Sums don't depend on the order of rows, so
    late files and rows count like any others, and no state or watermark is
    needed.  A retried batch replaces its own rows.

    ``summarize`` turns a batch into rows with ``window_start``, ``window_end``,
    the ``keys`` and values to add up; ``merge`` names another way to combine a
    value.  ``finish`` makes the results from the sums, by default themselves;
    its windows may reach over ``reach`` of earlier and later sums.  After each
    batch ``deliver``, if given, gets the results of all windows that changed.
    """

    def __init__(self, path: str, summarize: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                 merge: dict[str, Callable[[str], Column]] | None = None,
                 finish: Callable[[DataFrame], DataFrame] | None = None,
                 reach: timedelta = timedelta(0), deliver: Deliver | None = None):
        self.batches, self.summarize = BatchTables(path, self._tier), summarize
        self.keys = ["window_start", "window_end", *keys]
        self.merge, self.finish = merge or {}, finish or (lambda sums: sums)
        self.reach, self.deliver = reach, deliver

    def initialize(self, stream: DataFrame) -> None:
        """Make the folder readable before any batch."""
        self.batches.initialize(self.summarize(stream.sparkSession.createDataFrame([], stream.schema)))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.batches.write(self.summarize(batch), batch_id)
        if self.deliver:
            own = spark.read.schema(self.batches.schema).parquet(self.batches.folder(batch_id))
            first, last = own.agg(F.min("window_start"), F.max("window_start")).first()
            if first is not None:
                start = F.col("window_start")
                rows = self.batches.read(spark, batch_id)
                near = self._added(rows.where(start.between(first - self.reach, last + self.reach)))
                self.deliver(self.finish(near).where(start.between(first - self.reach, last)), batch_id)

    def _added(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[
            self.merge[c](c).alias(c) if c in self.merge else F.sum(c).cast("long").alias(c)
            for c in rows.columns if c not in self.keys
        ]).select(*rows.columns)

    def _tier(self, rows: DataFrame) -> DataFrame:
        # Sorted, so that a batch reads the row groups of its own windows only.
        return self._added(rows).sortWithinPartitions("window_start")

    def results(self, spark: SparkSession) -> DataFrame:
        """The results of all batches so far; also readable while the stream runs."""
        return self.finish(self._added(self.batches.read(spark)))


def run_sums(
    stream: DataFrame,
    sums: WindowSums,
    checkpoint: str,
    trigger: str | None = None,
    wait: bool = True,
    sink: Deliver | None = None,
) -> StreamingQuery:
    """Stream micro-batches into ``sums``, through ``sink`` if given.

    With ``wait`` the call returns once an available-now run has caught up
    (or, with a processing-time ``trigger``, when the query stops).  Run
    again with the same paths, it resumes after the last committed batch.
    """
    sums.initialize(stream)
    query = start(stream.writeStream.foreachBatch(sink or sums.write_batch), checkpoint, trigger)
    if wait:
        query.awaitTermination()
    return query


def _seconds(interval: str) -> int:
    number, unit = interval.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}
    return int(number) * scale[unit]


def windows_from_panes(
    panes: DataFrame,
    keys: Sequence[str],
    counts: Sequence[str],
    window: str,
    slide: str,
) -> DataFrame:
    """Sliding-window sums from per-pane sums.

    ``panes`` holds tumbling panes (``window_start``, ``window_end``) one
    ``slide`` long.  A window of length ``window`` starting every ``slide``
    (epoch-aligned) is the union of ``window / slide`` consecutive panes, so
    each pane is added to the windows that contain it and summed per
    (window, keys).  Streaming state then holds one row per pane and key
    instead of one per window and key.
    """
    size_s, slide_s = _seconds(window), _seconds(slide)
    if size_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    steps = size_s // slide_s
    spread = panes.select(
        *keys, *counts,
        F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("_k"),
        F.col("window_start").alias("_pane"),
    )
    start = F.timestamp_seconds(F.unix_seconds("_pane") - F.col("_k") * slide_s)
    placed = spread.select(
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {size_s} SECONDS")).alias("window_end"),
        *keys, *counts,
    )
    return placed.groupBy("window_start", "window_end", *keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in counts]
    )

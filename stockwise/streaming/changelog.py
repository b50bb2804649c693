"""Replay-safe change-log sink and the reader that compacts it."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stockwise.sources.storage import VersionedTable, exists, read_text, write_text

BATCH = "batch_id"


class ChangeLogSink:
    """``foreachBatch`` sink writing each micro-batch under its batch id.

    The write replaces only that batch's partition, so a batch that Spark
    replays after a failure leaves exactly one copy of its rows.
    """

    def __init__(self, path: str, summarise: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path
        self.summarise = summarise or (lambda batch: batch)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (
            self.summarise(batch).withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path)
        )


def run_available(
    stream: DataFrame, sink_path: str, checkpoint: str, summarise: Callable[[DataFrame], DataFrame] | None = None
) -> StreamingQuery:
    """Process everything available now, then stop; state and progress
    are kept under ``checkpoint`` for the next run.  With ``summarise``, the
    log gets what it makes of each micro-batch, and the stream needs no state."""
    query = (
        stream.writeStream.outputMode("append" if summarise else "update")
        .foreachBatch(ChangeLogSink(sink_path, summarise))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark = stream.sparkSession
    # The log's schema is kept beside it, so a log with no rows yet (or
    # only empty batches) still reads as an empty table.
    if not exists(spark, _schema_path(sink_path)):
        written = summarise(spark.createDataFrame([], stream.schema)).schema if summarise else stream.schema
        write_text(spark, _schema_path(sink_path), written.add(BATCH, "long").json())
    _mkdirs(spark, sink_path)
    return query


def _schema_path(sink_path: str) -> str:
    return sink_path.rstrip("/") + ".schema.json"


def _mkdirs(spark: SparkSession, path: str) -> None:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(p)


def _read_log(spark: SparkSession, sink_path: str) -> DataFrame:
    if exists(spark, _schema_path(sink_path)):
        schema = StructType.fromJson(json.loads(read_text(spark, _schema_path(sink_path))))
        return spark.read.schema(schema).parquet(sink_path)
    return spark.read.parquet(sink_path)


def read_changes(spark: SparkSession, sink_path: str, snapshots: str | None = None) -> DataFrame:
    """Change-log rows still to be reduced: the latest compacted snapshot
    (if any) plus the batches written after it.  The batch filter prunes
    whole ``batch_id`` folders, so old batches are never re-read."""
    log = _read_log(spark, sink_path)
    entry = VersionedTable(spark, snapshots).current() if snapshots else None
    if entry is None:
        return log
    base = spark.read.parquet(entry["dir"])
    return log.filter(F.col(BATCH) > entry["through"]).unionByName(base.select(*log.columns))


def newest_per_key(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest emitted row of each key, with its batch id.  A plain
    ``max`` over (batch id, values) per key, aggregated map-side."""
    newest = F.max(F.struct(F.col(BATCH), *[F.col(v) for v in values])).alias("_n")
    return rows.groupBy(*keys).agg(newest).select(
        *keys, *[F.col(f"_n.{v}").alias(v) for v in values], F.col(f"_n.{BATCH}").alias(BATCH)
    )


def latest_changes(
    spark: SparkSession, sink_path: str, keys: Sequence[str], values: Sequence[str], snapshots: str | None = None
) -> DataFrame:
    """The current table of a running aggregate: newest row per key."""
    return newest_per_key(read_changes(spark, sink_path, snapshots), keys, values).drop(BATCH)


def compact_changes(
    spark: SparkSession, sink_path: str, snapshots: str, reduce: Callable[[DataFrame], DataFrame]
) -> int:
    """Write the reduced change log (one row per key, log-shaped, with a
    batch id) as a new snapshot covering every batch written so far, so
    later reads start from it.  Returns the last batch covered."""
    rows = read_changes(spark, sink_path, snapshots)
    through = rows.agg(F.max(BATCH)).first()[0]
    if through is None:
        return -1
    versions = VersionedTable(spark, snapshots)
    folder = versions.new_version_dir()
    reduce(rows.filter(F.col(BATCH) <= through)).write.parquet(folder)
    versions.commit({"dir": folder, "through": int(through)})
    return int(through)


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table under ``root`` as a file stream: a folder of Parquet
    files is streamed as it grows; a table held in one Parquet file is
    picked out of ``root`` by name."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    if _is_dir(spark, path):
        return folder_stream(spark, path, schema, max_files)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(root)


def _is_dir(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def folder_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """Read a folder that receives new Parquet files as a file stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)

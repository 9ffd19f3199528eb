"""Stream sources, keyed-table sinks and query supervision.

Keyed tables: stateful streams emit only the keys a micro-batch changed
(update mode).  ``keyed_table_writer`` stores each batch's changed rows under
``batch=<id>``, overwriting that folder if the batch is replayed after a
failure, so every batch lands exactly once.  Every few batches the writer merges
them into a snapshot with one row per key.  ``read_keyed_table`` takes the newest
snapshot and the batches after it, so reading doesn't slow down as batches add up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from thermotill.sources.tables import CSV_READ_EXACT

SNAPSHOT_EVERY = 20


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    header: bool = True,
) -> DataFrame:
    """Files arriving under ``path``, read with a declared schema (never inferred).

    ``file_glob`` restricts the source to matching file names, e.g. one table
    of a folder of tables.  CSV is read with a header, permissively, columns
    bound by position.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", header).option("mode", "PERMISSIVE").options(**CSV_READ_EXACT)
    return reader.load(path)


def read_table_stream(
    spark: SparkSession, folder: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables, as a stream of its files.

    The table may be one file or a folder of part files.  The path is given as
    a glob that matches exactly that name, because a file stream source needs
    a folder or a pattern as its root, not a single file.
    """
    pattern = f"{folder.rstrip('/')}/{name}.parque[t]"
    return read_stream(spark, pattern, schema, max_files_per_trigger=max_files_per_trigger)


def await_query(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a query to finish and raise its failure; with a timeout, stop it and raise once that has passed."""
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish within {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def keyed_table_writer(
    path: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    keys: Sequence[str] = (),
    snapshot_every: int = SNAPSHOT_EVERY,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that records each batch's changed keys, passed through ``finish``, under ``path``.

    With ``keys``, every ``snapshot_every`` batches are merged into the table's snapshot: keys
    that changed are updated and new ones are added.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish else batch
        rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")
        if keys and (batch_id + 1) % snapshot_every == 0:
            values = [name for name in rows.columns if name not in keys]
            merged = read_keyed_table(batch.sparkSession, path, keys, values, before=batch_id)
            merged.write.mode("overwrite").parquet(f"{_snapshots(path)}/upto={batch_id}")

    return write


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}-snapshots"


def read_keyed_table(
    spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], before: int | None = None
) -> DataFrame:
    """Current state of a keyed table: for each key, its row from the latest batch.

    With ``before``, snapshots from that batch on are passed over.
    """
    log = spark.read.parquet(path)
    try:
        snapshots = spark.read.parquet(_snapshots(path))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        usable = snapshots if before is None else snapshots.where(F.col("upto") < before)
        newest = usable.agg(F.max("upto")).first()[0]
        if newest is not None:
            merged = snapshots.where(F.col("upto") == newest).withColumnRenamed("upto", "batch")
            log = log.where(F.col("batch") > newest).unionByName(merged)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def start_keyed(
    df: DataFrame,
    table: str,
    checkpoint: str,
    name: str | None = None,
    available_now: bool = False,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    keys: Sequence[str] = (),
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start an update-mode aggregation that maintains the keyed table at ``table``.

    ``finish`` shapes each batch's rows; ``keys`` lets the table be compacted into snapshots.
    """
    return start_updates(df, keyed_table_writer(table, finish, keys, snapshot_every), checkpoint, name, available_now)


def start_updates(
    df: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start an update-mode aggregation whose changed keys go to ``write`` with the batch's number."""
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(write).start()


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start an append-mode stream into a file sink."""
    writer = df.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)

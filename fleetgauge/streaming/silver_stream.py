"""Keep silver trips current while raw trip files keep arriving.

Raw records arrive late and repeated, and the copy a key keeps (earliest
start, then the tie-break order of the batch job) can arrive after a copy it
must replace.  The stream therefore keeps, per micro-batch, the best copy of
every key in that batch and appends those rows to a change log; silver is the
best copy per key across the whole log, then validated, localised, labelled
and flagged exactly as in the batch job.

Taking the best copy is associative, commutative and idempotent, so:

* arrival order and batching do not change the result;
* a micro-batch replayed after a failure (Spark's checkpoint makes it replay
  with the same id) only adds copies that lose or tie, never a second row;
* each batch writes a new, uniquely named folder and readers take only
  folders whose write committed, so nothing has to be deleted or rewritten;
* every ``MERGE_EVERY`` batches the best copies so far are written as one
  folder, and readers start from the newest of these, so that reading silver
  costs a scan of the kept copies and not of all that ever arrived.

Most keys arrive once, in a batch as in the log, so only rows that may have
copies are shuffled to find the best one; a batch is read more than once for that.

Vehicle labels rank over all kept rows, so they are computed when silver is
read, never per batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge import schemas
from fleetgauge.functions import timecols
from fleetgauge.operators import cleaning
from fleetgauge.session import scratch_dir
from fleetgauge.sources import store, tables


MERGE_EVERY = 24


def _write_batch(log_dir: str, merge_every: int = MERGE_EVERY):
    def write(batch: DataFrame, batch_id: int) -> None:
        best = cleaning.dedupe_first(batch.select(*schemas.RAW_TRIP_COLUMNS))
        suffix = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        best.write.mode("errorifexists").parquet(f"{log_dir}/batch={suffix}")
        if (batch_id + 1) % merge_every == 0:
            merged = cleaning.dedupe_first(kept_copies(batch.sparkSession, log_dir))
            merged.write.mode("errorifexists").parquet(f"{log_dir}/merged={suffix}")
    return write


def start_silver_stream(spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream from the trip files under ``source_dir``.

    ``checkpoint_dir`` holds the stream's progress; restarting with the same
    folders resumes after the last committed batch.
    """
    reader = spark.readStream.schema(schemas.RAW_TRIPS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source_dir)
    writer = (raw.writeStream.foreachBatch(_write_batch(log_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def committed_batches(spark: SparkSession, log_dir: str, kind: str = "batch") -> list[str]:
    """Folders of the change log whose write committed, in batch order; ``kind``
    is ``batch`` or ``merged``."""
    fs, base, jvm = store._fs(spark, log_dir)
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        p = status.getPath()
        if p.getName().startswith(f"{kind}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            out.append(p.toString())
    return sorted(out)


def _batch_number(folder: str) -> int:
    return int(folder.rsplit("=", 1)[1].split("-")[0])


def kept_copies(spark: SparkSession, log_dir: str) -> DataFrame:
    """The newest merged copies and those of every batch after them."""
    paths = committed_batches(spark, log_dir, "merged")[-1:]
    merged_to = _batch_number(paths[0]) if paths else -1
    paths += [p for p in committed_batches(spark, log_dir) if _batch_number(p) > merged_to]
    if not paths:
        return spark.createDataFrame([], schemas.RAW_TRIPS)
    return spark.read.schema(schemas.RAW_TRIPS).parquet(*paths)


def silver_from_log(spark: SparkSession, log_dir: str, zone: str = timecols.DEFAULT_ZONE) -> DataFrame:
    """Current silver trips from the change log."""
    copies = kept_copies(spark, log_dir)
    return cleaning.silver_from_kept(cleaning.kept_trips(copies), zone, raw=copies)


def stream_silver_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stream over the trip table until every file has been read,
    then return silver trips as the stream keeps them."""
    work = scratch_dir(spark, "silver-stream")
    table = f"{source_dir.rstrip('/')}/taxi_trips.parquet"
    tables.require_columns(spark, table, schemas.RAW_TRIP_COLUMNS)
    # As a pattern the path may be one file or a folder of part files; a plain
    # path may only be a folder.
    query = start_silver_stream(spark, table[:-1] + "[t]", f"{work}/log", f"{work}/checkpoint")
    query.awaitTermination()
    return silver_from_log(spark, f"{work}/log")

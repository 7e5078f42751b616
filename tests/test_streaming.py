import os

from pyspark.sql import Window, functions as F

from fleetgauge.operators import cleaning
from fleetgauge.plans import trips
from fleetgauge.streaming import silver_stream
from tests.builders import raw_frame, raw_trip, wide_rows_shuffled


def _deliver(df, path):
    """Write a frame as one parquet file, as a feed delivers it."""
    import pyarrow.parquet as pq
    pq.write_table(df.toArrow(), path)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_resumes_and_equals_batch_silver(spark, small_dir, tmp_folder):
    raw = trips.land_raw_trips(spark, small_dir)
    src, log, ckpt = (os.path.join(tmp_folder, n) for n in ("incoming", "log", "checkpoint"))
    # Deliver the table as four files, latest starts first, so the copy a
    # repeated key keeps often arrives after the copy it must replace.
    ranked = raw.withColumn("_part", F.ntile(4).over(Window.orderBy(F.col("trip_start_timestamp").desc())))
    parts = [ranked.where(F.col("_part") == i).drop("_part") for i in range(1, 5)]
    os.makedirs(src)
    for i in (1, 2):
        _deliver(parts[i - 1], os.path.join(src, f"part-{i}.parquet"))

    q = silver_stream.start_silver_stream(spark, src, log, ckpt, file_glob="*.parquet", max_files_per_trigger=1)
    q.awaitTermination()
    first_batches = len(silver_stream.committed_batches(spark, log))
    assert first_batches == 2

    # The stream was stopped; two more files arrive; it restarts from its checkpoint.
    for i in (3, 4):
        _deliver(parts[i - 1], os.path.join(src, f"part-{i}.parquet"))
    q = silver_stream.start_silver_stream(spark, src, log, ckpt, file_glob="*.parquet", max_files_per_trigger=1)
    q.awaitTermination()
    assert len(silver_stream.committed_batches(spark, log)) == 4

    assert _same(silver_stream.silver_from_log(spark, log), trips.build_silver_trips(spark, small_dir))


def test_replayed_batch_changes_nothing(spark, small_dir, tmp_folder):
    raw = trips.land_raw_trips(spark, small_dir)
    log = os.path.join(tmp_folder, "log")
    write = silver_stream._write_batch(log)
    write(raw, 0)
    write(raw, 0)   # the same micro-batch delivered again after a failure
    write(raw.limit(10), 1)
    assert _same(silver_stream.silver_from_log(spark, log), trips.build_silver_trips(spark, small_dir))


def test_stream_reads_a_table_of_part_files(spark, small_dir, tmp_folder):
    trips.land_raw_trips(spark, small_dir).repartition(5).write.parquet(f"{tmp_folder}/taxi_trips.parquet")
    streamed = silver_stream.stream_silver_trips(spark, tmp_folder)
    assert streamed.count() > 0 and _same(streamed, trips.build_silver_trips(spark, small_dir))


def test_merged_log_gives_the_same_silver(spark, small_dir, tmp_folder):
    raw = trips.land_raw_trips(spark, small_dir)
    log = os.path.join(tmp_folder, "log")
    write = silver_stream._write_batch(log, merge_every=2)
    for i, part in enumerate(raw.randomSplit([1.0, 1.0, 1.0], seed=1)):
        write(part, i)
    assert len(silver_stream.committed_batches(spark, log, "merged")) == 1
    assert _same(silver_stream.silver_from_log(spark, log), trips.build_silver_trips(spark, small_dir))


def test_reading_the_log_shuffles_only_rows_that_may_have_copies(spark, tmp_folder):
    write = silver_stream._write_batch(tmp_folder)
    write(raw_frame(spark, [raw_trip(f"u{i}") for i in range(300)] + [raw_trip("late")]), 0)
    write(raw_frame(spark, [raw_trip("late", fare=2.0)]), 1)
    silver = silver_stream.silver_from_log(spark, tmp_folder)
    assert silver.count() == 301 and silver.where("unique_key = 'late'").first().fare == 2.0
    unlabelled = cleaning.kept_trips(silver_stream.kept_copies(spark, tmp_folder))
    assert wide_rows_shuffled(unlabelled) <= 2
    assert "getbit" in silver._jdf.queryExecution().optimizedPlan().toString()

"""Sharding over fixed virtual slots.

A record belongs to one of ``FAMILIES * LANES`` virtual slots for ever: its
text picks the family, its id the lane.  Bytes are summed per slot, and a
small slot-to-shard map says where each slot lives.  Rebalancing edits that
map and moves whole slots; it never hashes records anew.  Maps are stored as
numbered versions.

Copies of one text share a family and a shard.  Only a family heavier than a whole
shard should be (a text copied millions of times) is dealt out lane by lane, so one
hot text cannot fill a shard or a task.

The slot count is fixed, so planning handles the same few thousand rows
whatever the size of the corpus; records themselves stay in Spark.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

FAMILIES = 2048
LANES = 8
SLOTS = FAMILIES * LANES


def virtual_slot(text: Column, record_id: Column) -> Column:
    """The slot of a record; NULL text counts as empty text."""
    family = F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(FAMILIES))
    return (family * LANES + F.pmod(F.xxhash64(record_id), F.lit(LANES))).cast("int")


def slot_loads(slotted: DataFrame) -> DataFrame:
    """Bytes and rows of each slot in use, from columns ``virtual_slot`` and ``size``."""
    return slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def plan_map(loads: dict[int, int], n_shards: int, previous: list[int] | None = None,
             tolerance: float = 0.01) -> list[int]:
    """The shard of every slot, given the bytes of the slots in use.

    Without a previous map all slots are dealt, the heaviest first, each to
    the lightest shard.  With one, slots stay where they are except those
    taken from shards above the mean by more than ``tolerance``, and those of
    shards that no longer exist.
    """
    fair = sum(loads.values()) / n_shards
    units = []
    for family in range(FAMILIES):
        slots = range(family * LANES, (family + 1) * LANES)
        weight = sum(loads.get(s, 0) for s in slots)
        units += [(weight, slots)] if weight <= fair else [(loads.get(s, 0), [s]) for s in slots]
    units.sort(key=lambda u: (-u[0], u[1][0]))

    shard_of = [0] * SLOTS
    held: list[list] = [[] for _ in range(n_shards)]
    moving = []
    for unit in units:
        home = previous[unit[1][0]] if previous else n_shards
        (held[home] if home < n_shards else moving).append(unit)
    for units_here in held:
        total = sum(w for w, _ in units_here)
        for unit in list(units_here):
            if total - unit[0] >= fair and total > fair * (1 + tolerance):
                units_here.remove(unit)
                moving.append(unit)
                total -= unit[0]
    lightest = [(sum(w for w, _ in h), shard) for shard, h in enumerate(held)]
    heapq.heapify(lightest)
    for weight, slots in sorted(moving, key=lambda u: (-u[0], u[1][0])):
        total, shard = lightest[0]
        heapq.heapreplace(lightest, (total + weight, shard))
        held[shard].append((weight, slots))
    for shard, units_here in enumerate(held):
        for _, slots in units_here:
            for s in slots:
                shard_of[s] = shard
    return shard_of


def write_map(spark: SparkSession, shard_of: list[int], folder: str, version: int) -> None:
    """Store a map as ``folder/version=N``; an existing version is never overwritten."""
    listed = F.split(F.lit(" ".join(map(str, shard_of))), " ")
    (spark.range(1, numPartitions=1).select(F.posexplode(listed).alias("virtual_slot", "shard"))
     .select("virtual_slot", F.col("shard").cast("int"))
     .write.mode("errorifexists").parquet(f"{folder}/version={version}"))


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """The stored map: ``virtual_slot``, ``shard``; one row for each of the fixed slots."""
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def shard_records(records: DataFrame, id_column: str, text_column: str, n_shards: int, folder: str,
                  version: int = 1, previous_version: int | None = None) -> DataFrame:
    """Put every record into one of ``n_shards`` shards of near equal bytes.

    Returns the id column, ``size`` (UTF-8 bytes plus 1; NULL text has size
    1), ``text_crc32`` (0 for NULL or empty text), ``virtual_slot``,
    ``shard`` and ``position`` (0, 1, ... within the shard without gaps).
    The map goes to ``folder`` as ``version``; with ``previous_version`` it
    is an edit of that one.  Repeated rows are all kept, each with a position
    of its own; an empty table gives an empty result.
    """
    spark = records.sparkSession
    text, record_id = F.col(text_column), F.col(id_column)
    slotted = records.select(
        record_id, (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        virtual_slot(text, record_id).alias("virtual_slot"))

    loads = slot_loads(slotted).collect()  # at most SLOTS rows
    previous = None
    if previous_version is not None:
        previous = [r["shard"] for r in read_map(spark, folder, previous_version).orderBy("virtual_slot").collect()]
    shard_of = plan_map({r["virtual_slot"]: r["bytes"] for r in loads}, n_shards, previous)
    write_map(spark, shard_of, folder, version)

    # Where each slot's records begin in its shard: a running count over the fixed slots.
    rows = [0] * SLOTS
    for r in loads:
        rows[r["virtual_slot"]] = r["rows"]
    filled, begins = [0] * n_shards, []
    for slot, shard in enumerate(shard_of):
        begins.append(filled[shard])
        filled[shard] += rows[slot]
    begin = F.element_at(F.split(F.lit(" ".join(map(str, begins))), " "), F.col("virtual_slot") + 1).cast("long")
    places = read_map(spark, folder, version).withColumn("begin", begin)

    within = Window.partitionBy("virtual_slot").orderBy(id_column, "size", "text_crc32")
    return (slotted.withColumn("rank", F.row_number().over(within) - 1)
            .join(F.broadcast(places), "virtual_slot")
            .select(id_column, "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("begin") + F.col("rank")).alias("position")))

"""Vectors in blocks of bounded size, and the best partners found over many blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F


def finite_vector(column: str) -> Column:
    """The vector in double precision, or NULL if it is empty or holds a NULL or non-finite component."""
    vector = F.col(column).cast("array<double>")
    return F.when((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), vector)


def packed(rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` that holds each other column of its rows as one binary value.

    Columns must be longs, doubles or arrays of them, without NULLs; keys must be
    chosen so that few enough rows share one.
    """
    names = [c for c in rows.columns if c != key]

    def pack(table: pa.Table) -> pa.Table:
        values = {key: table[key].slice(0, 1)}
        for name in names:
            column = table[name].combine_chunks()
            flat = column.flatten() if pa.types.is_list(column.type) else column
            values[name] = pa.array([flat.to_numpy(zero_copy_only=False).tobytes()], pa.binary())
        return pa.table(values)

    return rows.groupBy(key).applyInArrow(pack, ", ".join([f"{key} long", *[f"{n} binary" for n in names]]))


def join_blocks(many: DataFrame, blocks: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Join on ``key`` with the blocks spread over tasks by number, not by their bytes."""
    spread = min(n_blocks, 4 * int(many.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return many.repartition(spread, key).join(blocks.repartition(spread, key), key)


def best_partners(found: DataFrame, keys: list[str], partner: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``score`` for each value of ``keys``, with their ``rank``.

    Equal scores go by ascending ``partner``; a partner found more than once counts once.
    """
    once = found.repartition(*keys).groupBy(*keys, partner).agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), partner))
    return once.withColumn("rank", rank).where(F.col("rank") <= k)

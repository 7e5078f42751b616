"""Builders of small, made-up raw trip frames for tests."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from fleetgauge import schemas

CHICAGO = ZoneInfo("America/Chicago")
UTC = dt.timezone.utc


def local_instant(text: str) -> dt.datetime:
    """'YYYY-MM-DD HH:MM' in Chicago wall-clock time → aware UTC datetime."""
    naive = dt.datetime.strptime(text, "%Y-%m-%d %H:%M")
    return naive.replace(tzinfo=CHICAGO).astimezone(UTC)


def floor15(t: dt.datetime) -> dt.datetime:
    return t - dt.timedelta(minutes=t.minute % 15, seconds=t.second, microseconds=t.microsecond)


def raw_trip(key, taxi="V1", start="2023-05-01 10:00", seconds=600, miles=None, fare=10.0,
             company="Company A", **extra):
    """A raw trip row as a dict; the end is the start plus the duration,
    rounded down to 15 minutes, like the source feed."""
    s = local_instant(start) if isinstance(start, str) else start
    row = {c: None for c in schemas.RAW_TRIP_COLUMNS}
    if miles is None and seconds is not None:
        miles = round(max(seconds, 600) / 3600 * 10, 2)
    row.update(unique_key=key, taxi_id=taxi, trip_start_timestamp=s,
               trip_end_timestamp=None if seconds is None else floor15(s + dt.timedelta(seconds=seconds)),
               trip_seconds=seconds, trip_miles=miles, fare=fare, tips=1.0, tolls=0.0, extras=0.0,
               trip_total=None if fare is None else fare + 1.0, payment_type="Cash", company=company)
    row.update(extra)
    return row


def raw_frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in schemas.RAW_TRIP_COLUMNS) for r in rows],
                                 schemas.RAW_TRIPS)


def wide_rows_shuffled(df, columns=15):
    """Collect a frame and count the rows with at least so many columns that its
    plan wrote for a shuffle."""
    df.collect()
    todo, total = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            todo.append(node.plan())
        elif name != "ReusedExchange":
            if name == "Exchange" and _width(node) >= columns:
                total += node.metrics().apply("shuffleRecordsWritten").value()
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return total


def _width(node):
    """Columns of a plan node's rows, those inside structs included."""
    fields = node.schema().fields()
    return sum(f.dataType().length() if f.dataType().typeName() == "struct" else 1 for f in fields)

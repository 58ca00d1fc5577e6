"""How sources deliver: sessions of files that came together, and alerts while a source stays silent.

Both jobs read a stream of arrivals, one row per landed file, in order of landing. Each run takes what is new
since the last one and stops; a run that was stopped is completed by the next, without losing or
repeating a file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hearth.session import prepare_session
from hearth.sources.files import attach_source
from hearth.sources.layers import Layout, has_data, read_layer, read_layer_stream
from hearth.streaming.ingest import run_append

c = F.col

ARRIVALS = "file_path string, file_size bigint, mod_time timestamp, landed_at timestamp"


DELIVERIES = "deliveries"
ON_TIME, LATE, CLOSED, ALERTS = "files", "late_files", "closed_sessions", "silence_alerts"

# Files of one session are at most this far apart.
SESSION_GAP = "1 hour"
# Files modified longer than this before they landed belong to no session.
LATENESS = "1 day"

SILENCES = "source_name string, silent_since timestamp, overdue_at timestamp, resumed_at timestamp"
# Arrivals up to this far apart leave no gap.
LEAST_GAP_MICROS = 3_600_000_000
# A silence is overdue when it is longer than this percentage of the source's usual gap.
OVERDUE_PERCENT = 150
# Gaps after which a source has a usual one.
LEAST_GAPS = 2


# ---- delivery sessions -------------------------------------------------------------------------------

def _sessions(files: DataFrame) -> DataFrame:
    """Files of each source grouped by modification time into sessions."""
    return (files.groupBy("source_name", F.session_window("mod_time", SESSION_GAP))
            .agg(F.min("mod_time").alias("session_start"), F.max("mod_time").alias("session_end"), F.count(F.lit(1)).alias("file_count"),
                 F.count_if(c("file_size") == 0).alias("empty_files"), F.sum("file_size").alias("total_bytes"))
            .drop("session_window"))


def stream_sessions(spark: SparkSession, arrivals: DataFrame, sources: DataFrame, layout: Layout) -> None:
    """Take new arrivals into the tables of files on time, late files and closed sessions.

    The watermark runs twice ``LATENESS`` behind the newest file. No file on time is older than that, so none
    comes too late for its session, and the state holds only sessions of the last days.
    """
    prepare_session(spark)
    files = attach_source(arrivals.filter("file_path is not null"), sources).select("source_name", *arrivals.columns)
    on_time = F.coalesce(c("mod_time") >= c("landed_at") - F.expr(f"interval {LATENESS}"), F.lit(False))
    for rows, table in ((files.filter(on_time), ON_TIME), (files.filter(~on_time), LATE)):
        run_append(rows, layout.table(DELIVERIES, table), layout.checkpoint(table))
    seen = read_layer_stream(spark, layout.table(DELIVERIES, ON_TIME), files.schema)
    closed = _sessions(seen.withWatermark("mod_time", f"2 {LATENESS.split()[1]}s"))
    run_append(closed, layout.table(DELIVERIES, CLOSED), layout.checkpoint(CLOSED))


def delivery_sessions(spark: SparkSession, layout: Layout) -> DataFrame:
    """All sessions so far: the closed ones as stored, and open ones from the files that came after them."""
    files = read_layer(spark, layout.table(DELIVERIES, ON_TIME))
    if not has_data(spark, layout.table(DELIVERIES, CLOSED)):
        return _sessions(files)
    closed = read_layer(spark, layout.table(DELIVERIES, CLOSED))
    last = closed.groupBy(c("source_name").alias("name")).agg(F.max("session_end").alias("closed_until"))
    newer = files.join(last, c("source_name").eqNullSafe(c("name")), "left").filter("closed_until is null or mod_time > closed_until")
    return closed.unionByName(_sessions(newer))


# ---- silent sources ----------------------------------------------------------------------------------

def _overdue(last: int, total: int, gaps: int, percent: int) -> int | None:
    """When a silence that began at ``last`` is overdue, or None while the source has no usual gap."""
    return last + total * percent // (100 * gaps) if gaps >= LEAST_GAPS else None


def _watch(percent: int):
    """Follow one source: its last arrival, and the sum and number of its gaps, in microseconds."""

    def alert(source: str, since: int, overdue: int, resumed: int | None) -> tuple:
        at = lambda micros: pd.Timestamp(micros, unit="us")
        return source, at(since), at(overdue).floor("s"), pd.NaT if resumed is None else at(resumed)

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        source, = key
        last, total, gaps = state.get if state.exists else (None, 0, 0)
        alerts = []
        if state.hasTimedOut:
            alerts.append(alert(source, last, _overdue(last, total, gaps, percent), None))
        else:
            for landed in sorted(at for batch in batches for at in batch["landed"]):
                if last is not None and landed - last > LEAST_GAP_MICROS:
                    overdue = _overdue(last, total, gaps, percent)
                    if overdue is not None and landed > overdue:
                        alerts.append(alert(source, last, overdue, landed))
                    total, gaps = total + landed - last, gaps + 1
                last = landed if last is None else max(last, landed)
            state.update((last, total, gaps))
            overdue = _overdue(last, total, gaps, percent)
            if source is not None and overdue is not None:
                state.setTimeoutTimestamp(max(overdue // 1000, state.getCurrentWatermarkMs() + 1))
        if source is not None and alerts:
            frame = pd.DataFrame(alerts, columns=["source_name", "silent_since", "overdue_at", "resumed_at"])
            yield frame.astype({name: "datetime64[us]" for name in frame.columns[1:]})

    return follow


def stream_silences(spark: SparkSession, arrivals: DataFrame, sources: DataFrame, layout: Layout, percent: int = OVERDUE_PERCENT) -> None:
    """Add to the alert table: a row when a silence becomes overdue, and one when the source delivers again.

    Time runs on with every arrival of any source. A row without a path is a sign of the clock: it only says
    that its ``landed_at`` has been reached, so alerts come even while nothing is delivered at all.
    """
    prepare_session(spark)
    landed = F.unix_micros("landed_at").alias("landed")
    files = attach_source(arrivals.withWatermark("landed_at", "0 seconds"), sources).select("source_name", "landed_at", landed)
    alerts = files.groupBy("source_name").applyInPandasWithState(
        _watch(percent), SILENCES, "last long, total long, gaps long", "append", GroupStateTimeout.EventTimeTimeout)
    run_append(alerts, layout.table(DELIVERIES, ALERTS), layout.checkpoint(ALERTS))


def silence_alerts(spark: SparkSession, layout: Layout) -> DataFrame:
    """One row per source and overdue silence; ``resumed_at`` is NULL while it lasts."""
    log = read_layer(spark, layout.table(DELIVERIES, ALERTS))
    return log.groupBy("source_name", "silent_since").agg(F.max("overdue_at").alias("overdue_at"), F.max("resumed_at").alias("resumed_at"))

"""Scheduled ingestion: each run takes what landed since the last one and leaves a lasting record.

The raw table and the record hold one folder per run. A source may join later: its first run takes its
whole backlog, while the others go on from their last run, so their old files are not read again. The record
is written last. A run without one is completed by calling it again, and a recorded run does nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import quality
from hearth.plans import bronze
from hearth.plans.runner import BRONZE, RAW, missing_files
from hearth.session import scratch_path
from hearth.sources.layers import Layout, append_layer, has_data, list_children, read_layer

RUNS = "ingestion_runs"
RUN_FOLDER = "run=%Y%m%dT%H%M%S"

c = F.col


def _utc(at: dt.datetime | str) -> Column:
    return F.lit(str(at)).cast("timestamp")


def new_files(files: DataFrame, sources: DataFrame, last_runs: Mapping[str, str], run_time: dt.datetime) -> DataFrame:
    """Files of ``sources`` that landed before ``run_time`` and not before their source's last run.

    The conditions are plain comparisons of path and landing time, which reach the scan.
    """
    def since(source) -> Column:
        mine = c("file_path").startswith(source["landing_uri"])
        last = last_runs.get(source["source_name"])
        return mine if last is None else mine & (c("landed_at") >= _utc(last))

    # Sources are a short configuration list.
    wanted = [since(source) for source in sources.collect()]
    return files.filter((c("landed_at") < _utc(run_time)) & reduce(or_, wanted, F.lit(False)))


def run_ingestion(spark: SparkSession, files: DataFrame, sources: DataFrame, layout: Layout, run_time: dt.datetime) -> None:
    """Append the run's files to the raw table, then its counts per known source to the record of runs.

    Earlier runs that were stopped before their record was written are completed first.
    """
    run = f"{run_time:{RUN_FOLDER}}"
    raw, runs = f"{layout.table(BRONZE, RAW)}/{run}", layout.table(BRONZE, RUNS)
    if has_data(spark, f"{runs}/{run}"):
        return
    started, recorded = (list_children(spark, layout.table(BRONZE, table)) for table in (RAW, RUNS))
    for stopped in sorted(name for name in set(started) - set(recorded) if "run=" <= name < run):
        run_ingestion(spark, files, sources, layout, dt.datetime.strptime(stopped, RUN_FOLDER))
    last_runs = {}
    if has_data(spark, runs):
        last = read_layer(spark, runs).groupBy("source_name").agg(F.max("run_time").cast("string"))
        last_runs = dict(map(tuple, last.collect()))
    rows = bronze.raw_rows(new_files(files, sources, last_runs, run_time), sources, _utc(run_time))
    append_layer(missing_files(spark, rows, raw), raw)

    taken = read_layer(spark, raw).groupBy("source_name").agg(
        F.sum("source_file_size").alias("new_bytes"), *quality.check_counts(bronze.raw_checks()))
    counts = ["new_files", "new_bytes", *[f"{name}_failures" for name in bronze.raw_checks()]]
    record = sources.select("source_name").join(taken.withColumnRenamed("files", "new_files"), "source_name", "left")
    append_layer(record.select(_utc(run_time).alias("run_time"), "source_name", *[F.ifnull(n, F.lit(0)).cast("long").alias(n) for n in counts])
                 .coalesce(1), f"{runs}/{run}")


FIRST_RUN = dt.datetime(2026, 5, 4)
WEEKS = 10
# Sources that become known with a later run.
JOINING = {"westmarsh_api": dt.datetime(2026, 6, 1)}


def scheduled_ingestion_runs(spark: SparkSession, tables_dir: str, first: dt.datetime = FIRST_RUN, weeks: int = WEEKS,
                             joining: Mapping[str, dt.datetime] = JOINING) -> DataFrame:
    """Ingest the landing files in weekly runs; return what each run took from each source known by then."""
    files, sources = bronze.landing_files(spark, tables_dir), bronze.feed_sources(spark, tables_dir)
    layout = Layout(scratch_path(spark, "scheduled-ingestion"))
    for run_time in (first + dt.timedelta(weeks=week) for week in range(weeks)):
        later = [name for name, start in joining.items() if start > run_time]
        run_ingestion(spark, files, sources.filter(~c("source_name").isin(later)), layout, run_time)
    return read_layer(spark, layout.table(BRONZE, RUNS)).drop("run")

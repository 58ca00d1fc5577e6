"""Delivery sessions and silence alerts against a plain walk over all arrivals, for any cut into batches."""

import datetime as dt
import random

import pytest

from hearth.session import scratch_path
from hearth.sources.layers import Layout, read_layer
from hearth.streaming import deliveries

START = dt.datetime(2026, 5, 1)
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def arrivals():
    """Made-up arrivals of three sources: bursts, long silences, late files, empty ones and exact hours between files."""
    rng = random.Random(5)
    rows = []
    for source in "abc":
        at = START
        for n in range(60):
            at += rng.choice([dt.timedelta(minutes=5), HOUR, HOUR, 9 * HOUR, 20 * HOUR]) if source != "c" or n % 30 else 90 * HOUR
            modified = at - rng.choice([0, 0, 0, 2, 23, 24, 25, 200]) * HOUR if n % 5 == 0 else at
            rows.append((f"/in/{source}/{n}", rng.choice([0, 10, 20]), modified, at))
    return sorted(rows, key=lambda r: r[3])


@pytest.fixture(scope="module")
def sources(spark):
    return spark.createDataFrame([(s, f"/in/{s}/") for s in "abc"], "source_name string, landing_uri string")


def run(spark, arrivals, job, cuts):
    feed, layout = scratch_path(spark, "arrivals"), Layout(scratch_path(spark, "deliveries"))
    edges = [0, *(int(len(arrivals) * cut) for cut in cuts), len(arrivals)]
    for a, b in zip(edges, edges[1:]):
        spark.createDataFrame(arrivals[a:b], deliveries.ARRIVALS).coalesce(1).write.mode("append").parquet(feed)
        job(spark.readStream.schema(deliveries.ARRIVALS).parquet(feed), layout)
    return layout


@pytest.mark.parametrize("cuts", [(), (0.3, 0.31, 0.8)])
def test_sessions(spark, arrivals, sources, cuts):
    layout = run(spark, arrivals, lambda stream, layout: deliveries.stream_sessions(spark, stream, sources, layout), cuts)
    expected, late = [], []
    for source in "abc":
        session = []
        for row in sorted((r for r in arrivals if r[0].startswith(f"/in/{source}/")), key=lambda r: r[2]):
            if row[2] < row[3] - 24 * HOUR:
                late.append(row[0])
                continue
            if session and row[2] - session[-1][2] > HOUR:
                expected.append((source, session))
                session = []
            session.append(row)
        expected.append((source, session))
    expected = [(s, rows[0][2], rows[-1][2], len(rows), sum(r[1] == 0 for r in rows), sum(r[1] for r in rows)) for s, rows in expected]
    assert sorted(map(tuple, deliveries.delivery_sessions(spark, layout).collect())) == sorted(expected)
    assert late and sorted(r["file_path"] for r in read_layer(spark, layout.table("deliveries", "late_files")).collect()) == sorted(late)
    if cuts:
        assert 0 < read_layer(spark, layout.table("deliveries", "closed_sessions")).count() < len(expected)


def expected_silences(arrivals, until):
    out = []
    for source in "abc":
        times = sorted(r[3] for r in arrivals if r[0].startswith(f"/in/{source}/"))
        gaps = []
        for at, following in zip(times, [*times[1:], None]):
            end = following or until
            if len(gaps) >= 2 and (end - at) / 1.5 > sum(gaps, dt.timedelta()) / len(gaps):
                out.append((source, at, (at + 1.5 * sum(gaps, dt.timedelta()) / len(gaps)).replace(microsecond=0), following))
            if end - at > HOUR:
                gaps.append(end - at)
    return sorted(out, key=str)


@pytest.mark.parametrize("cuts", [(), (0.2, 0.5, 0.55)])
def test_silences(spark, arrivals, sources, cuts):
    until = arrivals[-1][3] + 30 * HOUR
    feed = [*arrivals, (None, None, None, until)]
    layout = run(spark, feed, lambda stream, layout: deliveries.stream_silences(spark, stream, sources, layout), cuts)
    got = sorted(map(tuple, deliveries.silence_alerts(spark, layout).collect()), key=str)
    assert got == expected_silences(arrivals, until)
    assert {r[3] is None for r in got} == {True, False}

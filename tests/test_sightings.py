"""Sightings of listings and their records against all pairs, for any cut into batches."""

import datetime as dt
import json
import random

import pytest

from hearth.session import scratch_path
from hearth.sources.layers import Layout, read_layer
from hearth.streaming import sightings

START = dt.datetime(2026, 5, 1)
WEEK = dt.timedelta(days=7)
END = START + dt.timedelta(days=90)


@pytest.fixture(scope="module")
def feeds():
    """Made-up pages and records: one listing on most of them, ids that are no numbers, broken pages and exact weeks between both."""
    rng = random.Random(6)
    pages, records = [], []
    for n in range(60):
        ids = [rng.choice(["1", " 1 ", str(rng.randrange(2, 30)), "x", None]) for _ in range(4)]
        content = json.dumps({"resultList": [{"id": i} for i in ids]}) + ("junk" if n % 11 == 0 else "")
        pages.append((f"/page{n}", START + dt.timedelta(hours=12 * n), content if n % 13 else None))
    for n in range(120):
        at = START + dt.timedelta(hours=12 * rng.randrange(120))
        records.append((n, rng.choice(["1", " 1", str(rng.randrange(2, 30)), "x", None]), at))
    return pages, sorted(records, key=lambda r: r[2])


@pytest.mark.parametrize("cuts", [(), (10, 11, 30)])
def test_every_sighting_once(spark, feeds, cuts):
    pages, records = feeds
    expected = []
    for path, at, content in pages:
        if content and not content.endswith("junk"):
            for i in {x["id"].strip() for x in json.loads(content)["resultList"] if x["id"]} - {"x"}:
                answers = [(r[2], r[0]) for r in records if r[1] and r[1].strip() == i and at <= r[2] <= at + WEEK]
                expected.append((path, int(i), at, *(min(answers)[::-1] if answers else (None, None))))
    folders, layout = (scratch_path(spark, "pages"), scratch_path(spark, "records")), Layout(scratch_path(spark, "reconciled"))
    edges = [START, *(START + dt.timedelta(days=day) for day in cuts), END, END + WEEK]
    for a, b in zip(edges, edges[1:]):
        last = a == END
        for rows, at, kind, folder in ((pages, 1, sightings.PAGES, folders[0]), (records, 2, sightings.RECORDS, folders[1])):
            new = [r for r in rows if a <= r[at] < b] if not last else [(None, END, None) if at == 1 else (None, None, END)]
            spark.createDataFrame(new, kind).coalesce(1).write.mode("append").parquet(folder)
        streams = [spark.readStream.schema(kind).parquet(folder) for kind, folder in zip((sightings.PAGES, sightings.RECORDS), folders)]
        sightings.stream_reconciliation(spark, *streams, layout)
    got = [tuple(r) for r in read_layer(spark, layout.table("reconciled", "sightings")).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r[3] is None for r in got} == {True, False}

"""Listing histories and daily markets against a plain replay of all deliveries."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from hearth.plans import gold, history

START = dt.datetime(2026, 5, 1, 6)


@pytest.fixture(scope="module")
def versions():
    """Made-up valid versions: late older ones, equal times, redelivered copies and a gap of days."""
    rng = random.Random(3)
    rows = []
    for record in range(400):
        day = rng.choice([0, 1, 2, 3, 7, 8])
        rows.append((rng.choice([1, 1, 1, *range(2, 30)]), record, rng.choice([None, START - dt.timedelta(days=rng.randrange(9))]),
                     START + dt.timedelta(days=day, hours=rng.randrange(4)), rng.choice([None, "a", "b"]), f"/p{record % 7}",
                     rng.choice(["Alpha", "Beta", None, " "]), rng.choice([500_000, 512_300, 512_900, 7_000_001, 999_999_999])))
    return rows + rows[::40]


@pytest.fixture(scope="module")
def valid(spark, versions):
    return spark.createDataFrame(versions, "listing_id long, record_id long, modified_ts timestamp, ingestion_time timestamp, "
                                           "enc_id string, source_file_path string, city_name string, price long")


def order(row):
    _, record, modified, ingested, enc, path, _, _ = row
    return (modified is not None, modified or START, ingested, enc is not None, enc or "", path, record)


def test_periods_match_replay(valid, versions):
    expected = []
    for listing in {r[0] for r in versions}:
        mine = [r for r in versions if r[0] == listing]
        periods = []
        for now in sorted({r[3] for r in mine}):
            best = max((r for r in mine if r[3] <= now), key=order)
            if not periods or periods[-1][1] != best[1]:
                periods.append(best)
        for i, row in enumerate(periods):
            expected.append((listing, i + 1, row[1], row[7], row[7] - periods[i - 1][7] if i else None, row[3],
                             periods[i + 1][3] if i + 1 < len(periods) else None))
    got = [tuple(r) for r in history.validity_periods(valid).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_market_days_match_replay(valid, versions):
    expected, before = {}, {}
    first, last = (f(r[3] for r in versions).date() for f in (min, max))
    for day in (first + dt.timedelta(days=i) for i in range((last - first).days + 1)):
        now = {}
        for row in versions:
            if row[3].date() <= day and (row[0] not in now or order(row) > order(now[row[0]])):
                now[row[0]] = row
        cities = defaultdict(list)
        for row in now.values():
            cities[(row[6] or "").strip() or gold.UNKNOWN_CITY].append(row)
        for city, rows in cities.items():
            prices = sorted(r[7] for r in rows)
            expected[day, city] = (len(rows), sum(r[0] not in before for r in rows),
                                   sum(r[0] in before and before[r[0]][7] != r[7] for r in rows),
                                   pytest.approx(sum(prices) / len(prices), abs=0.006), prices[(len(prices) - 1) // 2])
        before = now
    got = {(r[0], r[1]): tuple(r[2:]) for r in history.market_days(valid).collect()}
    assert got == expected


def test_no_versions(valid):
    nothing = valid.filter("false")
    assert history.validity_periods(nothing).count() == 0
    assert history.market_days(nothing).count() == 0


def test_open_periods_hold_the_current_versions(spark, small_tables):
    open_now = history.listing_validity_periods(spark, small_tables).filter("valid_to is null").select("listing_id", "record_id")
    current = gold.current_listing_versions(spark, small_tables).select("listing_id", "record_id")
    assert sorted(open_now.collect()) == sorted(current.collect())

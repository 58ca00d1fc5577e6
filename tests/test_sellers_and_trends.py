"""Seller counts, ranks and rolling medians against plain versions."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from hearth.operators.ranks import rank_all
from hearth.plans import sellers, trends

START = dt.datetime(2026, 5, 1)


def test_ranks_with_ties(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([5.0, 5.0, rng.randrange(40) / 2, None])) for i in range(400)]
    values = [v for _, v in rows if v is not None]
    got = rank_all(spark.createDataFrame(rows, "id int, price double").repartition(3), "price")
    assert got.columns == ["id", "price", "n_higher", "n_lower"]
    assert sorted(map(tuple, got.collect())) == [(i, v, sum(x > v for x in values), sum(x < v for x in values)) for i, v in rows if v is not None]
    assert rank_all(got.select("id", "price").limit(0), "price").count() == 0


def test_overlapping_listings(spark):
    rng = random.Random(2)
    spans = []
    for _ in range(300):
        first = START + dt.timedelta(hours=12 * rng.randrange(20))
        spans.append((rng.choice([1, 1, 1, 2, 3, 4]), first, first + dt.timedelta(hours=12 * rng.choice([0, 0, 1, 5]))))
    spans.append((9, START, START))
    expected = []
    for owner in {s[0] for s in spans}:
        mine = [s[1:] for s in spans if s[0] == owner]
        on_offer = {at: sum(a <= at <= b for a, b in mine) for at, _ in mine}
        peak = max(on_offer.values())
        pairs = sum(a[0] <= b[1] and b[0] <= a[1] for i, a in enumerate(mine) for b in mine[:i])
        expected.append((owner, len(mine), peak, min(at for at, n in on_offer.items() if n == peak), pairs))
    got = sellers.overlaps(spark.createDataFrame(spans, "owner_id long, first_at timestamp, last_at timestamp"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


@pytest.mark.parametrize("ranges", [(sellers.MAY, sellers.JUNE), ((dt.date(2026, 5, 3), dt.date(2026, 5, 3)), (dt.date(2026, 5, 20), dt.date(2026, 7, 20))), ((dt.date(2025, 1, 1),) * 2, sellers.MAY)])
def test_moves_are_close_to_exact_counts(spark, ranges):
    rng = random.Random(3)
    rows = [(rng.choice(["A", "B", "C"]), START + dt.timedelta(days=rng.randrange(60)), rng.randrange(40_000) or None) for _ in range(60_000)]
    days = sellers.materialize(sellers.seller_days(spark.createDataFrame(rows, "source_city string, ingestion_time timestamp, owner_id long")), "made-up-days")
    seen = defaultdict(set)
    for city, at, owner in rows:
        for i, (low, high) in enumerate(ranges):
            if owner is not None and low <= at.date() <= high:
                seen[city, i].add(owner)
    got = {(r["from_city"], r["to_city"]): (r["seller_count"], r["moved_count"]) for r in sellers.city_moves(days, *ranges).collect()}
    assert len(got) == 6
    for (a, b), (everyone, moved) in got.items():
        exact = len(seen[a, 0] | seen[a, 1] | seen[b, 0] | seen[b, 1])
        assert abs(everyone - exact) <= 0.03 * exact
        assert abs(moved - len((seen[a, 0] - seen[a, 1]) & (seen[b, 1] - seen[b, 0]))) <= 0.03 * exact


def test_rolling_medians(spark):
    rng = random.Random(4)
    rows = [("X", place, START + dt.timedelta(days=day, hours=5), float(rng.randrange(1000, 9000)))
            for place, n in (("hot", 6000), ("calm", 30)) for day in (rng.choice([0, 1, 2, 30, 31, 70]) for _ in range(n))]
    kind = "city_name string, locality_name string, ingestion_time timestamp, benchmark_price_per_sqft double"
    early = spark.createDataFrame([r for r in rows if r[2].day < 3 and r[2].month == 5], kind)
    both = [trends.materialize(trends.day_summaries(df), "made-up-days") for df in (early, spark.createDataFrame(rows, kind).exceptAll(early))]
    got = {(r["locality_name"], r["trend_date"]): r for r in trends.rolling_medians(both[0].unionByName(both[1])).collect()}
    expected = {}
    for place in ("hot", "calm"):
        for day in (START.date() + dt.timedelta(days=i) for i in range(71)):
            values = sorted(v for _, p, at, v in rows if p == place and day - dt.timedelta(days=28) < at.date() <= day)
            if values:
                expected[place, day] = values
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        n, median = len(values), got[key]["median_price_per_sqft"]
        assert got[key]["record_count"] == n
        slack = 0 if n < 100 else n // 100
        middle = (n - 1) // 2
        assert values[max(0, middle - slack)] <= median <= values[min(n - 1, middle + slack)]

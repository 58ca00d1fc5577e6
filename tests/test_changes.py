"""Change feed, as-of join and repost prices against plain versions."""

import datetime as dt
import random

import pytest

from hearth.operators.asof import as_of_join
from hearth.plans import  reposts

START = dt.datetime(2026, 5, 1)


@pytest.mark.parametrize("span", ["day", "hour", "year"])
def test_as_of_join_with_one_hot_key(spark, span):
    rng = random.Random(2)
    times = [START + dt.timedelta(minutes=m) for m in range(0, 20_000, 7)]
    facts = [(key, at, n) for n, (key, at) in enumerate((k, t) for k in (1, 2, None) for t in rng.sample(times, 60 if k == 1 else 5))]
    rows = [(i, rng.choice([1] * 8 + [2, 3, None]), rng.choice(times)) for i in range(500)]
    got = as_of_join(spark.createDataFrame(rows, "id int, key int, at timestamp"), spark.createDataFrame(facts, "key int, at timestamp, value int"), "key", "at", ["value"], span)
    assert got.columns == ["id", "key", "at", "value"]
    newest = lambda key, at: max(((t, v) for k, t, v in facts if k == key and k is not None and t <= at), default=(None, None))[1]
    assert sorted(map(tuple, got.collect())) == [(*row, newest(*row[1:])) for row in rows]
    assert as_of_join(got.select("id", "key", "at").limit(0), got.select("key", "at", "value").limit(0), "key", "at", ["value"]).count() == 0


def test_price_gaps(spark):
    at = lambda day: START + dt.timedelta(days=day)
    # Listings 1 to 3 show one home, 4 and 5 another (both from the same moment), 6 has a home of its own.
    periods = [(1, 1, at(3), 110), (2, 1, at(0), 100), (2, 2, at(4), 200), (3, 1, at(4), 150), (3, 2, at(9), 100), (4, 1, at(1), 300), (5, 1, at(1), 299), (6, 1, at(0), 1)]
    homes = [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6)]
    got = reposts.price_gaps(spark.createDataFrame(periods, "listing_id long, period_no long, valid_from timestamp, price long"), spark.createDataFrame(homes, "listing_id long, property_id long"))
    assert got.columns == ["listing_id", "period_no", "valid_from", "price", "original_listing_id", "original_price", "price_gap_pct"]
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, at(3), 110, 2, 100, 10.0), (3, 1, at(4), 150, 2, 200, -25.0), (3, 2, at(9), 100, 2, 200, -50.0), (5, 1, at(1), 299, 4, 300, -0.33)]

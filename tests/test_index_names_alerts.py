"""The price index, name identities and quality alerts against plain versions."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from hearth.plans import alerts, identities, price_index
from hearth.session import scratch_path
from hearth.sources.layers import read_layer

MONDAY = dt.datetime(2026, 5, 4)
OPENINGS = "listing_id long, valid_from timestamp, price long, city_name string"


def index(spark, rows):
    got = price_index.price_index(price_index.weekly_growth(spark.createDataFrame(rows, OPENINGS))).collect()
    return {(r["city_name"], r["week_start"]): (r["price_index"], r["pair_count"]) for r in got}


def test_a_known_index_is_recovered(spark):
    rng = random.Random(1)
    level = [1.0, 1.1, 0.9, 1.3, 1.25, 1.6]
    rows = []
    for listing in range(200):
        worth = rng.randrange(10**8, 10**9)
        rows += [(listing, MONDAY + dt.timedelta(weeks=w, hours=rng.randrange(160)), round(worth * level[w]), "A") for w in sorted(rng.sample(range(6), 3))]
    rows += [(900 + i, MONDAY + dt.timedelta(weeks=w), 10**6, "B") for i, span in enumerate([(0, 1), (3, 4)]) for w in span]
    got = index(spark, rows)
    for week, expected in enumerate(level):
        assert got["A", (MONDAY + dt.timedelta(weeks=week)).date()][0] == pytest.approx(100 * expected, rel=1e-6)
    assert [got["B", (MONDAY + dt.timedelta(weeks=w)).date()] for w in (0, 1, 3, 4)] == [(100, 0), (100, 1), (None, 0), (None, 1)]


def test_the_index_has_the_least_error(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(60), MONDAY + dt.timedelta(hours=n * 5), rng.randrange(10**6, 10**7), "A") for n in range(200)]
    last, pairs = {}, []
    for listing, at, price, _ in rows:
        week = (at - MONDAY).days // 7
        if listing in last and last[listing][0] != week:
            pairs.append((last[listing][0], week, math.log(price / last[listing][1])))
        last[listing] = week, price
    weeks = sorted({w for pair in pairs for w in pair[:2]})
    design = np.zeros((len(pairs), len(weeks)))
    for i, (old, new, _) in enumerate(pairs):
        design[i, weeks.index(new)], design[i, weeks.index(old)] = 1, -1
    fitted = np.linalg.lstsq(design[:, 1:], np.array([p[2] for p in pairs]), rcond=None)[0]
    got = index(spark, rows)
    assert len(got) == len(weeks)
    for week, log_level in zip(weeks, [0, *fitted]):
        value, count = got["A", (MONDAY + dt.timedelta(weeks=week)).date()]
        assert value == pytest.approx(100 * math.exp(log_level)) and count == sum(p[1] == week for p in pairs)


def one_error(a, b):
    if "".join(filter(str.isdigit, a)) != "".join(filter(str.isdigit, b)) or min(len(a), len(b)) < 8:
        return False
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_identities_match_all_pairs(spark):
    rng = random.Random(3)
    names = {"Green Acres", "GREEN-ACRES", "green  acres", "Green Acers", "Green Acre", "Tower 12 East", "Tower 13 East", "Tower 21 East", "Tower 12 Eats",
             "Oak", "Oaks", "--", "**", "सूर्य विहार", "सूर्य-विहार", "Élan Gardens", "Elan Gardens"}
    for base in ("lakeviewpark", "hillside9", "abababab"):
        for _ in range(40):
            chars = list(base)
            for _ in range(rng.randrange(4)):
                i = rng.randrange(len(chars))
                chars[i:i + 1] = rng.choice([[], [chars[i], "a"], ["b"], ["9"], [chars[i], chars[i - 1]]])
            names.add("".join(chars))
    rows = [("project", city, name, rng.randrange(1, 4)) for city in ("X", "Y") for name in sorted(names) if name and (city == "X" or rng.random() < 0.5)]
    fold = dict(zip((r[2] for r in rows), (r[0] for r in spark.createDataFrame([(r[2],) for r in rows], "n string").select(identities.fold("n")).collect())))
    group = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            x, y = fold[a[2]], fold[b[2]]
            if a[1] == b[1] and (x and x == y or one_error(x, y)) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    best = {g: min((-r[3], r[2]) for r, own in zip(rows, group) if own == g)[1] for g in group}
    got = identities.name_identities(spark.createDataFrame(rows, "kind string, city_name string, spelling string, listing_count long"))
    assert sorted(map(tuple, got.collect())) == sorted((*row, best[g]) for row, g in zip(rows, group))
    identity = {r[2]: best[g] for r, g in zip(rows, group) if r[1] == "X"}
    assert identity["Green Acers"] == identity["GREEN-ACRES"] and identity["Tower 12 East"] != identity["Tower 21 East"] and identity["Oak"] != identity["Oaks"]


def test_alerts_match_a_plain_count(spark):
    rng = random.Random(4)
    rules = ["price_reasonable", "has_images"]
    rows = []
    for record in range(3000):
        day = rng.choice([0, 1, 2, 3, 5, 19, 20, 40])
        rows.append((record, rng.choice("ab"), MONDAY + dt.timedelta(days=day), [r for r in rules if rng.random() < (0.4 if day in (3, 20) and r == rules[0] else 0.1)]))
    days = defaultdict(list)
    for _, source, at, failed in rows:
        days[source, at.date()].append(failed)
    expected = {}
    for (source, day), mine in days.items():
        past = [f for (s, d), some in days.items() if s == source and dt.timedelta(0) < day - d <= dt.timedelta(days=14) for f in some]
        for rule in rules if past else ():
            n, share, usual = len(mine), sum(rule in f for f in mine) / len(mine), sum(rule in f for f in past) / len(past)
            if share - usual > 3 * math.sqrt(usual * (1 - usual) / n):
                expected[source, day, rule] = (n, sum(rule in f for f in mine), share, usual)
    feed = spark.createDataFrame(rows + rows[::7], "record_id long, source_name string, ingestion_time timestamp, failed_expectations array<string>")
    table = scratch_path(spark, "made-up-alerts")
    for part in (feed.filter("ingestion_time < '2026-05-20'"), feed, feed):
        alerts.store_alerts(spark, alerts.quality_alerts(alerts.daily_failures(part)), table)
    got = read_layer(spark, table).collect()
    assert len(got) == len(expected) > 2
    for r in got:
        assert tuple(r)[3:] == pytest.approx(expected[tuple(r)[:3]])

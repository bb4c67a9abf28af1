"""Episodes, maps and trends against plain Python versions over made-up stations."""

from __future__ import annotations

import datetime
import itertools
import math
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from aerolog.plans import regions
from aerolog.tables import read_table

T0 = datetime.datetime(2025, 11, 3)
FACT = ("state string, city string, station string, pollutant_id string, latitude decimal(10,6), longitude decimal(10,6),"
        "observed_at timestamp_ntz, avg_value decimal(12,4)")
# Two groups of neighbours, one of them over the date line, a lone station, one by the pole and two without a position.
PLACES = {"a": (20.0, 80.0), "b": (20.06, 80.0), "c": (20.12, 80.0), "d": (0.0, 179.99), "e": (0.01, -179.98), "f": (45.0, 7.0),
          "g": (89.97, 10.0), "h": (None, 80.0), None: (95.0, 80.0)}


def km(a, b):
    (la, lo), (mb, mo) = [tuple(math.radians(float(x)) for x in p) for p in (a, b)]
    h = math.sin((mb - la) / 2) ** 2 + math.cos(la) * math.cos(mb) * math.sin((mo - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def placed(station):
    return PLACES[station][0] is not None and PLACES[station][0] <= 90


def close(s, t):
    return s == t or placed(s) and placed(t) and km(PLACES[s], PLACES[t]) <= 10


@pytest.fixture(scope="module")
def readings():
    rng = random.Random(5)
    times = [T0 + datetime.timedelta(minutes=30 * i) for i in range(0, 120)]
    return [("S", "X" if s else None, s, p, None if lat is None else Decimal(str(lat)), Decimal(str(lon)), at,
             None if rng.random() < 0.05 else Decimal(rng.randrange(-300, 2600)) / 10)
            for s, (lat, lon) in PLACES.items() for p in ("CO", None) for at in times if rng.random() < 0.45]


def test_episodes_match_linking_all_readings(spark, sf001, readings):
    bands = read_table(spark, sf001, "severity_bands")
    limit = next(b.upper_bound for b in bands.collect() if b.band_order == 2)
    high = [r for r in readings if r[7] is not None and r[7] > limit]
    group = list(range(len(high)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in itertools.combinations(range(len(high)), 2):
        a, b = high[i], high[j]
        if a[3] == b[3] and abs(a[6] - b[6]) <= datetime.timedelta(hours=1) and close(a[2], b[2]):
            group[root(i)] = root(j)
    episodes = defaultdict(list)
    for i, r in enumerate(high):
        episodes[root(i)].append(r)
    want = set()
    for rows in episodes.values():
        first = min(rows, key=lambda r: (r[6], r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
        want.add((first[3], first[6], *first[:3], max(r[6] for r in rows), len(rows), len({r[2] for r in rows}), max(r[7] for r in rows)))
    got = [tuple(r) for r in regions.regional_episodes(spark.createDataFrame(readings, FACT), bands).collect()]
    assert set(got) == want and len(got) == len(want) and max(r[7] for r in got) >= 3


def test_an_episode_goes_on_past_midnight_and_for_days(spark, sf001):
    at = [("a", 0, h) for h in range(70)] + [("b", 0, 70), ("c", 0, 71), ("a", 0, 74)]
    rows = [("S", "X", s, "CO", Decimal(str(PLACES[s][0])), Decimal(80), T0 + datetime.timedelta(hours=h), Decimal(200)) for s, _, h in at]
    got = regions.regional_episodes(spark.createDataFrame(rows, FACT), read_table(spark, sf001, "severity_bands")).collect()
    assert sorted((r.n_readings, r.n_stations) for r in got) == [(1, 1), (72, 3)]


def test_the_grid_matches_measuring_from_every_point(spark, readings):
    daily = defaultdict(list)
    for _, _, s, p, *_, at, v in readings:
        if v is not None and placed(s):
            daily[s, p, at.date()].append(v)
    # Every grid point in the rows that the made-up stations can reach.
    rows = {r for s in PLACES if placed(s) for r in range(int(PLACES[s][0] * 20) - 4, int(PLACES[s][0] * 20) + 5) if r <= 1800}
    near = defaultdict(list)
    for r, c in itertools.product(rows, range(-3600, 3600)):
        for s in PLACES:
            if placed(s) and abs(PLACES[s][0] - r / 20) < 0.1 and (d := km(PLACES[s], (r / 20, c / 20))) <= 10:
                near[s].append((Decimal(r) / 20, Decimal(c) / 20, d))
    want = defaultdict(list)
    for (s, p, day), values in daily.items():
        for lat, lon, d in near[s]:
            want[lat, lon, p, day].append((1 / max(d, 0.1) ** 2, float(sum(values)) / len(values)))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in regions.daily_pollution_grid(spark.createDataFrame(readings, FACT)).collect()}
    assert set(got) == set(want) and max(n for _, n in got.values()) >= 3
    for key, values in want.items():
        estimate, n = got[key]
        assert n == len(values) and estimate == pytest.approx(sum(w * v for w, v in values) / sum(w for w, _ in values))


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_trends_match_looking_at_all_pairs(monkeypatch, block):
    monkeypatch.setattr(regions, "BLOCK", block)
    rng = random.Random(3)
    for n in (2, 3, 4, 9, 30):
        for spread in (1, 3, 10**12):
            day = np.array(sorted(rng.sample(range(-50, 200), n)))
            units = np.array([rng.randrange(-spread, spread) for _ in range(n)])
            pairs = list(itertools.combinations(range(n), 2))
            slopes = [(int(units[j]) - int(units[i])) / int(day[j] - day[i]) for i, j in pairs]
            slope, s, p = regions.trend(day, units)
            assert slope == statistics.median(slopes) and s == sum((x > 0) - (x < 0) for x in slopes)
            assert regions.trend(day, -units) == (-slope, -s, p)


def test_significance_of_a_steady_rise(spark):
    rows = [("S", None, "A", "CO", None, None, T0 + datetime.timedelta(days=d, hours=h), Decimal(d + h)) for d in range(10) for h in (0, 2)]
    rows.append(("S", "Y", "A", "CO", None, None, T0, Decimal(1)))  # a single day has no trend
    (got,) = regions.city_trend_test(spark.createDataFrame(rows, FACT)).collect()
    # 45 rising pairs; the variance of ten days without ties is 125.
    assert tuple(got) == ("S", None, "CO", 10, 1.0, 45, round(math.erfc(44 / math.sqrt(250)), 6))

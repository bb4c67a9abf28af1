"""Histories, alerts, repairs and station comparisons against plain Python versions and hand-worked rows."""

from __future__ import annotations

import datetime
import json
import math
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from aerolog import jobs
from aerolog.operators.timeline import best_over_time
from aerolog.plans.facts import reading_facts
from aerolog.plans.neighbours import OTHER, STATION, Surroundings, nearby_station_bias, nearby_stations, pollutant_correlation
from aerolog.schemas import RAW
from aerolog.tables import read_table

T0 = datetime.datetime(2025, 11, 3, 1)


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def landed(spark, *items):
    """Made-up landed records of one station: (minutes after the first batch, fields)."""
    base = {"state": "S", "city": "X", "station": "A", "pollutant_id": "PM2.5", "last_update": "03-11-2025 01:00:00"}
    return spark.createDataFrame(
        [(T0 + datetime.timedelta(minutes=m), "made up", json.dumps(base | fields), f"{i:02d}", "X", "A")
         for i, (m, fields) in enumerate(items)], RAW)


def test_best_over_time_matches_looking_at_every_moment(spark):
    spans = [("g", 3, 9, 5), ("g", 4, 6, 1), ("g", 8, 20, 2), ("g", 30, None, 7), ("g", 31, 33, 7), (None, 0, 1, 3),
             (None, 1, 2, 3), (None, 5, 1 << 20, 9)]
    got = best_over_time(spark.createDataFrame(spans, "k string, start long, end long, candidate int"), ["k"], 21).collect()
    want = {}
    for k in ("g", None):
        mine = [s for s in spans if s[0] == k]
        for at in {t for s in mine for t in s[1:3] if t is not None}:
            want[k, at] = min((c for _, a, b, c in mine if a <= at and (b is None or at < b)), default=None)
    assert {(r.k, r["at"]): r.candidate for r in got} == want


def _band(level, bands):
    if level is None:
        return None
    return next((b.band for b in bands if b.upper_bound is None or level <= b.upper_bound), None) if level >= 0 else "Unknown"


def test_an_older_reading_takes_over_when_the_latest_turns_missing(spark):
    from aerolog.plans.history import city_latest_history
    from aerolog.plans.staging import staged_readings
    log = landed(spark, (0, {"avg_value": "5"}), (15, {"avg_value": "7", "last_update": "03-11-2025 02:00:00"}),
                 (30, {"avg_value": "7", "last_update": "03-11-2025 02:00:00"}),
                 (45, {"avg_value": "NA", "last_update": "03-11-2025 02:00:00"}), (60, {"avg_value": "NA"}))
    rows = sorted(city_latest_history(staged_readings(log)).collect(), key=lambda r: r.valid_from)
    minutes = [(int(r.avg_value), *[t and (t - T0).seconds // 60 for t in (r.valid_from, r.valid_to)]) for r in rows]
    assert minutes == [(5, 0, 15), (7, 15, 45), (5, 45, 60)]


def test_batches_within_a_second_stay_apart(spark):
    from aerolog.plans.history import city_latest_history
    from aerolog.plans.staging import staged_readings
    log = landed(spark, (0, {"avg_value": "5"}), (0.001, {"avg_value": "4"}), (0.002, {"avg_value": "6"}))
    rows = sorted(city_latest_history(staged_readings(log)).collect(), key=lambda r: r.valid_from)
    assert [int(r.avg_value) for r in rows] == [5, 4, 6] and rows[0].valid_to == rows[1].valid_from < rows[2].valid_from


def test_a_growing_history_equals_a_rebuilt_one(spark, sf001, tmp_path):
    from aerolog.plans.history import LatestHistory
    raw = read_table(spark, sf001, "raw_observations")
    first, second = raw.select(F.percentile_approx(F.unix_seconds("ingested_at"), [0.5, 0.9])).first()[0]
    at = F.unix_seconds("ingested_at")
    parts = raw.where(at <= first), raw.where((at > first) & (at <= second)), raw.where(at > second)
    history = LatestHistory(spark, str(tmp_path))
    for part in (0, 1, 1, 2):  # the second part comes again, as after a stop
        history.append(parts[part], part)
    rebuilt = jobs.city_latest_history(spark, sf001)
    assert same(history.read(), rebuilt) and rebuilt.where("valid_to is null").count() > 0


def _km(a, b):
    (la, lo), (mb, mo) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((mb - la) / 2) ** 2 + math.cos(la) * math.cos(mb) * math.sin((mo - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_neighbours_and_bias_match_comparing_all_stations(spark):
    # Made-up stations around the date line, a pole and one city; one lacks a position.
    places = {"a": (0.0, 179.99), "b": (0.01, -179.98), "c": (89.99, 10.0), "d": (89.98, -170.0), "e": (20.0, 80.0),
              "f": (20.05, 80.05), "g": (20.2, 80.0), "h": (None, 80.0), None: (20.0, 80.001)}
    rows = [("S", "X", s, p, None if lat is None else Decimal(str(lat)), Decimal(str(lon)),
             T0 + datetime.timedelta(hours=h), Decimal(len(s or "") + 7 * h * i))
            for i, (s, (lat, lon)) in enumerate(places.items()) for p in ("NO2", "CO", None) for h in range(3) if (i + h) % 4]
    fact = spark.createDataFrame(rows, "state string, city string, station string, pollutant_id string, latitude decimal(10,6),"
                                 "longitude decimal(10,6), observed_at timestamp_ntz, avg_value decimal(12,4)")
    placed = {s: p for s, p in places.items() if p[0] is not None}
    close = {(s, t) for s in placed for t in placed if s != t and _km(placed[s], placed[t]) <= 10}
    assert {(r.station, r.near_station) for r in nearby_stations(fact).collect()} == close and len(close) >= 8
    pairs = defaultdict(list)
    for a in rows:
        for b in rows:
            if (a[2], b[2]) in close and a[3] == b[3] is not None and a[6] == b[6]:
                pairs[a[2], a[3]].append((a[7] - b[7], b[2]))
    got = {(r.station, r.pollutant_id): (r.n_pairs, r.n_neighbours, r.mean_difference) for r in nearby_station_bias(fact).collect()}
    assert got == {k: (len(v), len({n for _, n in v}), round(sum(d for d, _ in v) / len(v), 8)) for k, v in pairs.items()}


def test_pollutants_that_never_vary_have_no_correlation(spark):
    values = {"CO": (1, 2, 4), "NH3": (2, 4, 8), "NO2": (5, 5, 5), "SO2": (9, 6, 0)}  # made-up hourly readings
    fact = spark.createDataFrame([("S", "X", None, p, T0 + datetime.timedelta(hours=h), Decimal(v))
                                  for p, row in values.items() for h, v in enumerate(row)],
                                 "state string, city string, station string, pollutant_id string, observed_at timestamp_ntz, avg_value decimal(12,4)")
    got = {(r.pollutant_a, r.pollutant_b): (r.n_pairs, r.correlation) for r in pollutant_correlation(fact).collect()}
    assert got == {("CO", "NH3"): (3, 1.0), ("CO", "NO2"): (3, None), ("CO", "SO2"): (3, -1.0), ("NH3", "NO2"): (3, None),
                   ("NH3", "SO2"): (3, -1.0), ("NO2", "SO2"): (3, None)}


def test_readings_are_not_repeated_for_every_neighbour(spark):
    # Sixty made-up stations on one spot, each with one reading at a time of its own but for the last two.
    fact = spark.createDataFrame([("S", "X", f"{i:02d}", "CO", Decimal("20.5"), Decimal("80.5"), T0 + datetime.timedelta(hours=min(i, 58)), Decimal(i))
                                  for i in range(60)],
                                 "state string, city string, station string, pollutant_id string, latitude decimal(10,6),"
                                 "longitude decimal(10,6), observed_at timestamp_ntz, avg_value decimal(12,4)")
    around = Surroundings(fact, 10.0)
    others = fact.selectExpr("state near_state", "city near_city", "station near_station", "observed_at")
    assert around.placed(fact.drop("latitude"), around.stations, STATION).count() == 60
    assert around.placed(others, around.seen_from(), OTHER).count() == 60
    got = {(r.station, r.n_pairs, r.n_neighbours, r.mean_difference) for r in nearby_station_bias(fact).collect()}
    assert got == {("58", 1, 1, Decimal(-1)), ("59", 1, 1, Decimal(1))}

"""Checks and diagnostics on a few hand-worked rows."""

from __future__ import annotations

import datetime
import json
from decimal import Decimal as D

from aerolog.functions.payload import staged_payload
from aerolog.plans import diagnostics as diag
from aerolog.plans.dashboards import city_map_points
from aerolog.schemas import RAW

DAY = datetime.datetime(2025, 10, 1)
STAGED = ("ingested_at timestamp, record_hash string, country string, state string, city string, station string, "
          "pollutant_id string, latitude decimal(10,6), longitude decimal(10,6), observed_at timestamp_ntz, "
          "avg_value decimal(12,4), min_value decimal(12,4), max_value decimal(12,4), dq_flag string")


def at(hour, minute=0):
    return DAY + datetime.timedelta(hours=hour, minutes=minute)


def rows(spark, *items):
    """Made-up readings, as staged or fact rows, from the fields that matter."""
    base = {"ingested_at": at(2), "record_hash": "h", "state": "S", "city": "X", "station": "A", "pollutant_id": "CO",
            "observed_at": at(1), "dq_flag": "ok"}
    names = [f.split()[0] for f in STAGED.replace("(10,6)", "").replace("(12,4)", "").split(", ")]
    return spark.createDataFrame([tuple((base | i).get(n) for n in names) for i in items], STAGED)


def found(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_checks_list_each_failure(spark):
    fact = rows(spark, {}, {"station": None, "pollutant_id": None}, {"station": "null", "dq_flag": "odd"},
                {"dq_flag": "odd"}, {"dq_flag": None})
    assert found(diag.check_not_null(fact), "column_name", "station", "pollutant_id") == [
        ("pollutant_id", None, None), ("station", None, None)]
    assert found(diag.check_accepted_values(fact), "value", "n") == [("odd", 2)]


def test_payload_parses_back(spark):
    staged = rows(spark, {"city": 'Zürich "x"', "latitude": D("1.5"), "avg_value": D("0.0001")})
    payload = staged_payload(staged).first().payload
    assert "Zürich" in payload
    assert json.loads(payload) == {
        "country": None, "state": "S", "city": 'Zürich "x"', "station": "A", "pollutant_id": "CO", "latitude": 1.5,
        "longitude": None, "observed_at": "2025-10-01 01:00:00", "avg_value": 0.0001, "min_value": None, "max_value": None}


def test_map_points_average_distinct_positions(spark):
    places = [("A", 10, 20), ("A", 10, 20), ("B", 20, 40), ("C", None, 50)]
    fact = rows(spark, *[{"station": s, "latitude": None if a is None else D(a), "longitude": D(b)} for s, a, b in places])
    levels = spark.createDataFrame([("S", "X", D(7)), ("S", "Y", D(8))], "state string, city string, max_aqi decimal(12,4)")
    assert found(city_map_points(levels, fact), "city", "latitude", "longitude", "max_aqi") == [
        ("X", 15.0, 30.0, D(7)), ("Y", None, None, D(8))]


def test_key_drift_and_busiest_stations(spark):
    # Made-up records; the last one isn't an object.
    landed = [(at(1), '{"a": 1, "b": null}', "A"), (at(2), '{"a": 1}', "A"), (at(3), '{"b": {"c": 1}}', None),
              (at(4), "[]", None), (at(30), '{"a": 2}', "B")]
    raw = spark.createDataFrame([(t, "made up", r, str(i), "X", s) for i, (t, r, s) in enumerate(landed)], RAW)
    first, second = DAY.date(), at(30).date()
    assert found(diag.payload_key_drift(raw), "day", "key_name", "n_records", "share") == [
        (first, "a", 2, 0.5), (first, "b", 2, 0.5), (second, "a", 1, 1.0)]
    assert [(r.station, r.approx_rows) for r in diag.approx_busiest_stations(raw, 2).collect()] == [(None, 2), ("A", 2)]


def test_readings_that_lost_their_value(spark):
    staged = rows(spark, {"avg_value": D(5)}, {"avg_value": D(6), "ingested_at": at(3)}, {"ingested_at": at(4)},
                  {"station": "B"}, {"station": "C", "ingested_at": at(1)}, {"station": "C", "avg_value": D(1)})
    assert found(diag.regressed_readings(staged), "station", "last_valid_value", "last_valid_ingested_at") == [("A", D(6), at(3))]


def test_delays_count_from_the_first_landing(spark):
    staged = rows(spark, {"ingested_at": at(1, 10)}, {"ingested_at": at(9)}, {"station": "B", "ingested_at": at(0, 59)},
                  {"station": "C", "ingested_at": at(7, 1)}, {"station": "D", "ingested_at": at(7)}, {"observed_at": None})
    assert found(diag.arrival_delay_profile(staged), "n_readings", "median_delay", "max_delay", "n_late") == [(4, 10, 361, 1)]


def test_station_reports(spark):
    fact = rows(spark, {"latitude": D(1), "longitude": D(2)}, {"latitude": D(1), "longitude": D(2), "observed_at": at(1, 30)},
                {"latitude": D(1), "longitude": D(3), "observed_at": at(5), "dq_flag": "missing"},
                {"station": None, "latitude": D(1), "longitude": D(1), "observed_at": at(30)})
    assert found(diag.station_position_changes(fact), "longitude", "first_observed", "last_observed", "n_readings") == [
        (D(2), at(1), at(1, 30), 2), (D(3), at(5), at(5), 1)]
    assert found(diag.station_completeness(fact), "station", "n_hours", "n_valid_hours", "completeness") == [
        ("A", 2, 1, 2 / 24), (None, 1, 1, 1 / 24)]
    assert found(diag.stale_stations(fact), "station", "last_observed", "hours_behind") == [("A", at(5), 25)]
    assert found(diag.stale_stations(fact, hours=25), "station") == []


def test_city_variants_ignore_case_and_outer_white_space(spark):
    names = ["Delta", "delta ", " DELTA", "Delta\x1c", "ΟΣ", "οσ", "İl", "il", "Echo", "Echo", None]
    got = found(diag.city_name_variants(rows(spark, *[{"city": n} for n in names])), "normalized", "variant", "n_rows")
    assert got == sorted([("delta", "Delta", 1), ("delta", "delta ", 1), ("delta", " DELTA", 1),
                          ("οσ", "ΟΣ", 1), ("οσ", "οσ", 1),
                          ("il", "İl", 1), ("il", "il", 1)], key=repr)

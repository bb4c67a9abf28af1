"""Edge cases of the column functions: guarded casts, times, text, fingerprint."""

from __future__ import annotations

import datetime
import json
from decimal import Decimal

from pyspark.sql import functions as F

from aerolog.functions.fingerprint import fingerprint_text, record_fingerprint
from aerolog.functions.json_fields import field_text, parse_record
from aerolog.functions.values import exact_mean, feed_timestamp, safe_decimal
from aerolog.plans.staging import extract_fields


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_safe_decimal_accepts_only_plain_decimals(spark):
    texts = ["12", "007", "-3.5", "1.23455", "-1.23455", "-0.00004", "99999999.9999",
             "99999999.99995", "123456789", "NA", "", "+5", ".5", "5.", "1e3", "1,200",
             " 12", "12 ", "12\n"]
    got = _one_col(spark, texts, lambda c: safe_decimal(c, 12, 4))
    want = [Decimal("12.0000"), Decimal("7.0000"), Decimal("-3.5000"), Decimal("1.2346"),
            Decimal("-1.2346"), Decimal("0.0000"), Decimal("99999999.9999"),
            None, None, None, None, None, None, None, None, None, None, None, None]
    assert got == want


def test_coordinates_round_to_six_places(spark):
    got = _one_col(spark, ["28.6139", "77.2090123456", "123456"],
                   lambda c: safe_decimal(c, 10, 6))
    assert got == [Decimal("28.613900"), Decimal("77.209012"), None]


def test_feed_timestamp_formats(spark):
    texts = ["2024-03-05 10:00:00", "05-03-2024 10:00:00", "2024-03-05 1:2:3", "",
             "2024-03-05", "2024-03-05T10:00:00", "5-3-2024 10:00:00", "31-02-2024 10:00:00",
             "2024-03-05 24:00:00", "2024-03-05 10:00", "2024-03-05 10:00:00.5",
             "2024-03-05 10:00:00 ", "29-02-2024 23:59:59"]
    got = _one_col(spark, texts, feed_timestamp)
    t = datetime.datetime
    assert got == [t(2024, 3, 5, 10), t(2024, 3, 5, 10), t(2024, 3, 5, 1, 2, 3), None, None,
                   None, None, None, None, None, None, None, t(2024, 2, 29, 23, 59, 59)]


def test_field_text_keeps_strings_and_plain_numbers(spark):
    # Made-up records for the test.
    rec = ('{"a": "  Ünï “x” ", "b": 0.0001, "c": 12.0, "d": 12, "e": null, '
           '"f": "1e3", "g": 1e-05, "a2": "0.0001"}')
    df = spark.createDataFrame([(rec,)], "r string").select(parse_record("r").alias("v"))
    row = df.select(*[field_text(F.col("v"), k).alias(k)
                      for k in ["a", "b", "c", "d", "e", "f", "g", "a2", "zz"]]).first()
    assert row["a"] == "  Ünï “x” "
    assert row["b"] == "0.0001"
    assert row["c"] == "12.0"
    assert row["d"] == "12"
    assert row["e"] is None and row["zz"] is None
    assert row["f"] == "1e3"
    assert row["g"] == "0.00001"
    assert row["a2"] == "0.0001"


def test_fingerprint_of_golden_record(spark):
    # Made-up record for the test.
    rec = {"country": "India", "state": "S1", "city": "Alpha", "station": "A1",
           "pollutant_id": "PM2.5", "last_update": "05-03-2024 10:00:00", "avg_value": "100"}
    df = spark.createDataFrame([(json.dumps(rec),)], "r string")
    row = df.select(fingerprint_text(parse_record("r")).alias("t"),
                    record_fingerprint("r").alias("h")).first()
    assert row["t"] == ('{"city": "Alpha", "country": "India", "last_update": "05-03-2024 '
                        '10:00:00", "pollutant_avg": null, "pollutant_id": "PM2.5", '
                        '"pollutant_max": null, "pollutant_min": null, "state": "S1", '
                        '"station": "A1"}')
    assert row["h"] == "d0a66470f722557aac6a76f774ed8e60e756654b644857ce6072961f6091aefe"


def test_fingerprints_of_odd_values(spark):
    # Made-up records for the test, with control characters and odd numbers.
    recs = [
        {"city": "A\x1fB\\u001F\"", "pollutant_avg": 1e-05},
        {"pollutant_avg": 12.0, "state": "é😀\n\t", "station": "Stn, \"q\" देव "},
        {"pollutant_avg": 1.5e16, "pollutant_min": 123456789.5, "pollutant_max": 0.0001},
        {"pollutant_avg": 100, "country": True, "station": None},
        {"pollutant_avg": 2.5e-07, "pollutant_min": -0.001, "city": "x\x0by\x0e\x7f"},
        {"avg_value": "5", "unit": "ug/m3"},
    ]
    known = [
        "d010494aae3ad123231a48a03a4ce346c290a83cafa4512aea70b7c05718f19b",
        "ee270ba56f9c740de5ba8ebe035f912abcf936960c81c23f7292954814b7c07a",
        "03a4a295396e680ad1824911dbf6e85f2775ecac9e517176857f4d91582d286e",
        "0a33bd06fe2174e296e20287e3249562c991f87ed63f40eeab98249ab5a9755c",
        "d060f4147296df020c73db1aedb4fb0c161bf6a8f32b2aef1b49e1bd56506670",
        "1b90b3b89dede909df3f83a006f7b87a01cb2806bf3d7dee83f646e85b30e407",
    ]
    df = spark.createDataFrame(
        [(json.dumps(r, ensure_ascii=False), h) for r, h in zip(recs, known, strict=True)],
        "record string, want string")
    rows = df.select("want", record_fingerprint("record").alias("got")).collect()
    assert [r.got for r in rows] == [r.want for r in rows]


def test_fingerprint_of_non_object_is_null(spark):
    df = spark.createDataFrame([("[1, 2]",), ("not json",)], "r string")
    assert [r[0] for r in df.select(record_fingerprint("r")).collect()] == [None, None]


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1, Decimal("0.0001")), (1, Decimal("0.0000")), (1, Decimal("0.0000")),
         (2, Decimal("-0.0001")), (2, Decimal("0.0000")), (3, Decimal("1.0000")),
         (3, Decimal("2.0000")), (3, Decimal("2.0000")), (4, None)],
        "g int, v decimal(12,4)")
    got = dict(df.groupBy("g").agg(exact_mean("v").alias("m")).collect())
    assert got[1] == Decimal("0.00003333")
    assert got[2] == Decimal("-0.00005000")
    assert got[3] == Decimal("1.66666667")
    assert got[4] is None


def test_extracted_numbers_keep_their_trailing_zeros(spark):
    # Made-up records; the second quotes its numbers, the third repeats a key inside a text.
    records = ['{"avg_value": 12.50, "min_value": 0.0001, "max_value": 100, "latitude": -3.00, "city": "A"}',
               '{"avg_value": "12.5", "min_value": " 1.0 ", "unit": 2.0}',
               '{"city": "say \\"avg_value\\": 7.0,", "avg_value": 7.00}']
    raw = spark.createDataFrame([(r, str(i)) for i, r in enumerate(records)], "record string, record_hash string")
    got = [tuple(r)[1:] for r in sorted(extract_fields(raw, ("record_hash",), ("avg_value", "min_value", "max_value", "latitude"))
                                        .collect())]
    assert got == [("12.50", "0.0001", "100", "-3.00"), ("12.5", " 1.0 ", None, None), ("7.00", None, None, None)]


def test_whole_numbers_of_any_length_keep_their_text(spark):
    sent = ["12345678901234567890123", "-9223372036854775809", "9223372036854775807", "12.0", "12", "12345678901234567890.50", "0.0001"]
    raw = spark.createDataFrame([(str(i), '{"city": %s}' % n) for i, n in enumerate(sent)], "record_hash string, record string")
    found = extract_fields(raw, keep=("record_hash",), fields=("city",)).orderBy("record_hash").collect()
    assert [r.city for r in found] == sent

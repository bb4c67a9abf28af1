"""The feed time parser agrees with a plain Python reading of the two formats."""

from __future__ import annotations

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolog.functions.values import feed_timestamp

YMD = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{1,2}):(\d{1,2})")
DMY = re.compile(r"(\d{2})-(\d{2})-(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})")


def expected(text: str):
    m = YMD.fullmatch(text)
    if m:
        y, mo, d, h, mi, s = map(int, m.groups())
    else:
        m = DMY.fullmatch(text)
        if not m:
            return None
        d, mo, y, h, mi, s = map(int, m.groups())
    try:
        return datetime.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


CORRUPTIONS = ["", "", "", "", "T", ".5", " ", "Z", "minute", "day31", "hour24", "unpad"]


@st.composite
def feed_times(draw):
    when = draw(st.datetimes(datetime.datetime(2015, 1, 1), datetime.datetime(2030, 12, 31)))
    pad = draw(st.booleans())
    h, mi, s = (f"{v:02d}" if pad else str(v) for v in (when.hour, when.minute, when.second))
    y, mo, d = f"{when.year:04d}", f"{when.month:02d}", f"{when.day:02d}"
    how = draw(st.sampled_from(CORRUPTIONS))
    if how == "day31":
        d = "31"
    if how == "hour24":
        h = "24"
    if how == "unpad":
        d = str(when.day)
    date = f"{y}-{mo}-{d}" if draw(st.booleans()) else f"{d}-{mo}-{y}"
    clock = f"{h}:{mi}" if how == "minute" else f"{h}:{mi}:{s}"
    sep = "T" if how == "T" else " "
    tail = how if how in (".5", " ", "Z") else ""
    return f"{date}{sep}{clock}{tail}"


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(feed_times(), min_size=200, max_size=200))
def test_parser_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(feed_timestamp(F.col("x"))).collect()]
    assert got == [expected(t) for t in texts]

"""Approximate, robust and modelling queries against brute force and held-out data."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from aerolog import jobs
from aerolog.plans.analytics import forecast_from_series, daily_series, missing_value_imputation
from aerolog.plans.marts import valued_facts


def _groups(fact, keys):
    out = defaultdict(list)
    for r in valued_facts(fact).select(*keys[:3], F.to_date("observed_at").alias("day"),
                                       "avg_value").collect():
        out[tuple(r[:4])].append(float(r.avg_value))
    return out


def test_approx_p95_lies_in_the_rank_band(spark, sf001):
    fact = jobs._fact(spark, sf001)
    groups = _groups(fact, ("city", "state", "pollutant_id"))
    for r in jobs.approx_city_daily_p95(spark, sf001).collect():
        vals = sorted(groups[(r.city, r.state, r.pollutant_id, r.day)])
        n = len(vals)
        assert r.n_obs == n
        target, band = math.ceil(0.95 * n), math.ceil(0.01 * n)
        positions = [i + 1 for i, v in enumerate(vals) if v == float(r.approx_p95)]
        assert any(abs(p - target) <= band for p in positions)


def test_approx_distinct_stations_close_to_exact(spark, sf001):
    fact = jobs._fact(spark, sf001)
    exact = {r.state: r.n for r in fact.groupBy("state")
             .agg(F.count_distinct("station").alias("n")).collect()}
    for r in jobs.approx_distinct_stations(spark, sf001).collect():
        assert abs(r.approx_stations - exact[r.state]) <= max(1, 0.05 * exact[r.state])


def _trim(values, k=3.0):
    kept, rounds = list(values), 0
    while True:
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((v - m) ** 2 for v in kept) / len(kept))
        nxt = [v for v in kept if abs(v - m) <= k * s]
        if len(nxt) == len(kept):
            return m, len(kept), rounds
        kept, rounds = nxt, rounds + 1


def test_outlier_trim_matches_brute_force(spark, sf001):
    fact = jobs._fact(spark, sf001)
    groups = _groups(fact, ("city", "state", "pollutant_id"))
    got = jobs.iterative_outlier_trim(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.city, r.state, r.pollutant_id, r.day)]
        mean, kept, rounds = _trim(vals)
        assert (r.n_kept, r.n_removed, r.n_rounds) == (kept, len(vals) - kept, rounds)
        assert abs(r.trimmed_mean - mean) < 1e-6


def test_forecast_beats_repeating_the_last_day(spark, sf01):
    series = daily_series(jobs._fact(spark, sf01))
    key = ["state", "city", "pollutant_id"]
    newest = Window.partitionBy(*key).orderBy(F.desc("day"))
    ranked = series.withColumn("_r", F.row_number().over(newest))
    # Each series' last day is held out; the day before it is the simple guess.
    forecasts = forecast_from_series(ranked.where("_r > 1").drop("_r"))
    days = ranked.groupBy(*key).agg(F.max(F.when(F.col("_r") == 1, F.col("mean"))).alias("truth"),
                                    F.max(F.when(F.col("_r") == 2, F.col("mean"))).alias("repeated"))
    scored = forecasts.join(days, key).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("forecast_mean") - F.col("truth"))).alias("ours"),
        F.avg(F.abs(F.col("repeated") - F.col("truth"))).alias("theirs")).first()
    assert scored.n > 100
    assert scored.ours < scored.theirs


def test_imputation_recovers_hidden_values(spark, sf001):
    fact = jobs._fact(spark, sf001)
    hidden = (fact.where(F.col("dq_flag") == "ok")
              .where(F.abs(F.hash("station", "observed_at")) % 10 == 0))
    keys = ["station", "city", "state", "pollutant_id", "observed_at"]
    masked = fact.join(hidden.select(*keys).withColumn("_h", F.lit(True)), keys, "left").select(
        *[F.when(F.col("_h"), None).otherwise(F.col(c)).alias(c) if c == "avg_value" else F.col(c)
          for c in fact.columns if c != "dq_flag"],
        F.when(F.col("_h"), F.lit("missing")).otherwise(F.col("dq_flag")).alias("dq_flag"))
    filled = missing_value_imputation(masked)
    pairs = filled.join(hidden.select(*keys, "avg_value"), keys)
    err = pairs.agg(F.avg(F.abs(F.col("imputed_value") - F.col("avg_value")))).first()[0]
    spread = hidden.agg(F.stddev_pop("avg_value")).first()[0]
    assert pairs.count() > 0.5 * hidden.count()
    assert err < float(spread)


def test_anomaly_scores_flag_a_planted_spike(spark, sf001):
    fact = jobs._fact(spark, sf001)
    rows = valued_facts(fact).where(F.col("station").isNotNull()).withColumn(
        "h", F.hour("observed_at"))
    busiest = (rows.groupBy("station", "pollutant_id", "h").count()
               .orderBy(F.desc("count"), "station", "pollutant_id", "h").first())
    target = (rows.where((F.col("station") == busiest.station)
                         & (F.col("pollutant_id") == busiest.pollutant_id)
                         & (F.col("h") == busiest.h)).orderBy("observed_at").first())
    keys = ["station", "city", "state", "pollutant_id", "observed_at"]
    spiked = fact.withColumn("avg_value", F.when(
        (F.col("station") == target.station) & (F.col("pollutant_id") == target.pollutant_id)
        & (F.col("observed_at") == F.lit(target.observed_at)),
        F.lit(99999999).cast("decimal(12,4)")).otherwise(F.col("avg_value")))
    from aerolog.plans.analytics import reading_anomaly_scores
    scores = reading_anomaly_scores(spiked)
    top = scores.orderBy(F.desc("score")).first()
    assert [top[k] for k in keys] == [target[k] for k in keys]

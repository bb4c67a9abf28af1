"""SQL views over the models and the mart restriction."""

from __future__ import annotations

import datetime

from aerolog import jobs
from aerolog.plans.dashboards import restrict
from aerolog.views import register_views


def test_views_answer_sql(spark, sf0001):
    names = register_views(spark, sf0001)
    assert "fct_city_daily" in names
    n = spark.sql("SELECT count(*) FROM fct_city_daily WHERE n_obs > 0").first()[0]
    assert n == jobs.city_daily_plan(spark, sf0001).count()


def test_restrict_selects_exact_values(spark, sf0001):
    daily = jobs.city_daily_plan(spark, sf0001)
    some = daily.select("state", "pollutant_id").first()
    got = restrict(daily, states=[some.state, None], pollutants=[some.pollutant_id],
                   day_from=datetime.date(2025, 10, 1))
    assert got.count() > 0
    assert got.where(f"state <> '{some.state}' OR pollutant_id <> '{some.pollutant_id}'") \
        .count() == 0

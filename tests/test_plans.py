"""Plan shape: no Python in the hot path, top-1 limits before shuffles, one parse."""

from __future__ import annotations

from aerolog import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_on_the_jvm(spark, sf0001):
    for name in ("staged_readings", "city_daily_plan", "national_daily_p95", "quality_report"):
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_dedup_and_latest_limit_before_the_shuffle(spark, sf0001):
    fact = jobs._fact(spark, sf0001)
    assert "WindowGroupLimit" in _plan(fact)
    latest = jobs._latest(spark, sf0001)
    assert _plan(latest).count("WindowGroupLimit") >= 2


def test_time_filter_does_not_repeat_the_record_parse(spark, sf0001):
    plan = _plan(jobs._fact(spark, sf0001))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("parseJson" in line for line in filters)


def test_daily_counts_values_before_ranking(spark, sf0001):
    from aerolog.plans.marts import city_daily
    plan = _plan(city_daily(jobs._fact(spark, sf0001)))
    # The reading dedup, the partially aggregated value counts, and the rank
    # window, which the final grouping reuses (a small input may add one more
    # exchange, spreading the scan over all cores).
    planned = [ln for ln in plan.splitlines()
               if "Exchange hashpartitioning" in ln and "ENSURE_REQUIREMENTS" in ln]
    assert len(planned) == 3, plan
    assert "partial_count" in plan

"""Queries over the models match their reference SQL on the sf0.01 tables.

The models themselves are checked with hand-worked rows elsewhere.
"""

from __future__ import annotations

import pytest

from aerolog import jobs
from aerolog.oracle import MODEL_VIEWS, oracle_statements
from tests.compare import diff, duckdb_rows, spark_rows

STATEMENTS = oracle_statements()


@pytest.fixture(scope="module")
def models(spark, sf001, tmp_path_factory) -> dict[str, str]:
    folder = tmp_path_factory.mktemp("models")
    built = dict(zip(MODEL_VIEWS, (jobs.staged_readings, jobs.reading_facts, jobs.city_daily, jobs.city_latest),
                     strict=True))
    for name, job in built.items():
        job(spark, sf001).write.parquet(str(folder / name))
    return {name: str(folder / name / "*.parquet") for name in built}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, sf001, models, name):
    s_cols, s_rows = spark_rows(getattr(jobs, name)(spark, sf001))
    d_cols, d_rows = duckdb_rows(sf001, STATEMENTS[name], models)
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    problems = diff(s_rows, d_rows)
    assert not problems, problems

"""Publishing the models as SQL views, for users who query with SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from aerolog.plans.facts import facts_from_staged
from aerolog.plans.marts import city_daily, city_latest, pollutant_dimension
from aerolog.plans.staging import staged_readings
from aerolog.tables import read_table


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register the raw log, staging, fact and marts as temporary views.

    Views are lazy: each query over them plans from the raw log. Names:
    raw_observations, stg_air_quality, fct_air_quality, fct_city_daily,
    fct_city_latest, dim_pollutant.
    """
    raw = read_table(spark, folder, "raw_observations")
    staged = staged_readings(raw)
    fact = facts_from_staged(staged)
    views = {
        "raw_observations": raw,
        "stg_air_quality": staged,
        "fct_air_quality": fact,
        "fct_city_daily": city_daily(fact),
        "fct_city_latest": city_latest(fact),
        "dim_pollutant": pollutant_dimension(fact),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)

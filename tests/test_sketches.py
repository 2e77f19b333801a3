"""Tests that compare sketch estimates with exact counts and ranks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazecast.analytics import sketches
from hazecast.catalog import POLLUTANTS
from hazecast.plans import dashboards
from tests.support import assert_same_rows, day, view


def test_approx_percentiles_are_within_rank_error_tolerance(spark, data_dir):
    air = view(data_dir, "air_once").to_pandas()
    air_by_period = {"all": air, **{str(ds): rows for ds, rows in air.groupby("ds")}}
    actual = dashboards.approx_pollution_percentiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (name, period) for name in POLLUTANTS for period in air_by_period
    )
    for row in actual:
        values = air_by_period[row.period][POLLUTANTS[row.pollutant]]
        values = values[np.isfinite(values)]
        assert row.readings == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_distinct_city_counts_are_exact_at_low_cardinality(spark, data_dir):
    exact_counts_sql = """(
        SELECT scope, coalesce(start, min(ds)), count(*), count(DISTINCT city_name),
               count(DISTINCT city_name) FILTER (isfinite(value) AND value > 35)
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS scope,
                     unnest([ds, date_trunc('week', ds)::DATE, NULL]) AS start
              FROM air WHERE city_name IS NOT NULL)
        GROUP BY scope, start)"""
    assert_same_rows(
        dashboards.approx_reporting_cities(spark, data_dir),
        view(data_dir, exact_counts_sql),
    )


def test_high_cardinality_sketches_are_compact_accurate_and_ignore_duplicates(spark):
    air = spark.range(400_000).select(
        F.date_add(F.lit(day(2)), (F.col("id") / 200_000).cast("int")).alias("ds"),
        (F.col("id") % 300_000).cast("string").alias("city_name"),
        F.lit(1.0).alias("value"),
    )
    daily_sketches = sketches.daily_city_sketches(air)
    counts = sketches.count_cities(daily_sketches)
    assert daily_sketches.agg(F.max(F.length("cities"))).first()[0] < 140_000
    for row in counts.collect():
        assert row.cities == pytest.approx(
            200_000 if row.scope == "day" else 300_000, rel=0.03
        )
        assert row.polluted_cities == 0
    counts_with_duplicates = sketches.count_cities(
        sketches.daily_city_sketches(air.union(air).repartition(5))
    )
    assert_same_rows(counts_with_duplicates.drop("row_count"), counts.drop("row_count"))

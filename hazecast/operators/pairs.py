"""The daily join of air and weather readings, and aggregations that avoid materializing it.

A *pair* is an air reading and a weather reading with the same run date and city name. The join is
many-to-many, so a high-volume city has far more pairs than readings. Aggregations over pairs use
per-city summaries instead, which keeps their cost linear in the number of readings.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import DAILY_FEATURES
from hazecast.functions.numbers import (
    finite_or_null,
    is_finite,
    stable_mean,
    has_multiple_values,
)
from hazecast.operators.filters import filter_complete_cases, filter_valid_city
from hazecast.operators.skew import HotKeys, lookup_join, pair_join, split_hot_keys
from hazecast.workspace import materialize

CITY_DAY = ("ds", "city_name")


def join_air_weather(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join air and weather readings on run date and city name. Reading times are not compared."""
    return pair_join(filter_valid_city(air), filter_valid_city(weather), CITY_DAY)


def aggregate_feeds(
    air: DataFrame, weather: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate both feeds by `keys` in one shuffle. The `is_air` flag identifies each row's feed."""
    combined = air.withColumn("is_air", F.lit(True)).unionByName(
        weather.withColumn("is_air", F.lit(False)), allowMissingColumns=True
    )
    return combined.groupBy(*keys).agg(
        F.count_if("is_air").alias("air_rows"),
        F.count_if(~F.col("is_air")).alias("weather_rows"),
        *aggregates
    )


def _label_summary(label: str) -> list[Column]:
    finite_label = finite_or_null(label)
    variance = F.when(
        has_multiple_values(finite_label), F.var_pop(finite_label)
    ).otherwise(0.0)
    return [
        F.count(finite_label).alias("weight"),
        stable_mean(finite_label).alias("label"),
        variance.alias("spread"),
    ]


def training_points(
    air: DataFrame,
    weather: DataFrame,
    label: str,
    features: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the complete pairs into one weighted training point per weather reading and group.

    `group_by` may name columns of either feed. `weight` is the point's pair count, `label` the mean label
    and `spread` the label variance. Any squared-error fit or score is the same as on the full join.
    """
    air_group_columns = [name for name in group_by if name in air.columns]
    weather_group_columns = [name for name in group_by if name not in air_group_columns]
    labels = (
        filter_complete_cases(air, [label])
        .groupBy(*CITY_DAY, *air_group_columns)
        .agg(*_label_summary(label))
    )
    weather_features = filter_complete_cases(weather, features).select(
        *CITY_DAY, *weather_group_columns, *features
    )
    return lookup_join(weather_features, labels, CITY_DAY)


@dataclass(frozen=True)
class CityDays:
    """Materialized label statistics and exact key counts per city and run date, from one scan of each feed."""

    summary: DataFrame

    @classmethod
    def of(cls, air: DataFrame, weather: DataFrame, label: str) -> "CityDays":
        air = filter_valid_city(air).select(*CITY_DAY, label)
        weather = filter_valid_city(weather).select(*CITY_DAY)
        return cls(
            materialize(aggregate_feeds(air, weather, CITY_DAY, *_label_summary(label)))
        )

    def training_points(self, weather: DataFrame, features: Sequence[str]) -> DataFrame:
        """Build the same points as the module-level `training_points`, without rescanning the air feed."""
        labels = self.summary.where("weight > 0").drop("air_rows", "weather_rows")
        weather_features = filter_complete_cases(weather, features).select(
            *CITY_DAY, *features
        )
        return self._hot_keys(F.col("weather_rows"), F.lit(1)).join(
            weather_features, labels
        )

    def join(self, air: DataFrame, weather: DataFrame) -> DataFrame:
        """Join the summarised readings, or a subset, like `join_air_weather` but without sampling for hot keys."""
        return self._hot_keys(F.col("air_rows"), F.col("weather_rows")).join_pairs(
            filter_valid_city(air), filter_valid_city(weather)
        )

    def _hot_keys(self, left_count: Column, right_count: Column) -> HotKeys:
        key_counts = self.summary.select(F.xxhash64(*CITY_DAY), left_count, right_count)
        return split_hot_keys(CITY_DAY, key_counts.toDF("key", "left", "right"))


def count_trainable_rows(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Count readings, pairs and complete pairs per run date, and derive the combine job's `outcome`."""
    city_counts = aggregate_feeds(
        air,
        weather,
        CITY_DAY,
        F.count_if(is_finite("value")).alias("usable_air"),
        F.count_if(is_finite(*DAILY_FEATURES)).alias("usable_weather"),
    )

    def count_pairs(air_count: str, weather_count: str) -> Column:
        return F.sum(
            F.when(F.col("city_name").isNull(), 0).otherwise(
                F.col(air_count) * F.col(weather_count)
            )
        )

    daily_counts = city_counts.groupBy("ds").agg(
        F.sum("air_rows").alias("air_rows"),
        F.sum("weather_rows").alias("weather_rows"),
        count_pairs("air_rows", "weather_rows").alias("joined_rows"),
        count_pairs("usable_air", "usable_weather").alias("complete_rows"),
    )
    outcome = F.when(F.col("complete_rows") > 0, "train").when(
        F.col("joined_rows") > 0, "fallback"
    )
    return daily_counts.withColumn("outcome", outcome.otherwise("empty"))

"""Filters that drop invalid or incomplete readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.numbers import is_finite


def filter_valid_city(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("city_name").isNotNull())


def filter_valid_time(readings: DataFrame, column: str) -> DataFrame:
    """Keep the readings whose parsed timestamp `column` is not null."""
    # Predicate pushdown would inline the parsing expression into each filter. A one-row explode makes it run once.
    return readings.withColumn(column, F.explode(F.array(column))).where(
        F.col(column).isNotNull()
    )


def filter_complete_cases(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep the readings with a non-null city name and finite values for all `measures`."""
    return filter_valid_city(readings).where(is_finite(*measures))

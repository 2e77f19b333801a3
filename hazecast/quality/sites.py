"""Data quality checks for the site catalog and its consistency with the air quality feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.geo import is_valid_position
from hazecast.functions.names import normalize_name
from hazecast.operators.filters import filter_valid_city
from hazecast.operators.skew import lookup_join
from hazecast.operators.spatial import join_nearest_point


def check_catalog(sites: DataFrame) -> DataFrame:
    """Flag invalid names and coordinates, and count the exact and near duplicates of each site's name."""
    is_blank_name = F.coalesce(F.trim("name") == "", F.lit(True))
    name_counts = (
        sites.where(~is_blank_name).groupBy("name").agg(F.count("*").alias("same"))
    )
    name_counts = name_counts.withColumn("spelling", normalize_name("name")).withColumn(
        "alike", F.sum("same").over(Window.partitionBy("spelling"))
    )
    return lookup_join(sites, name_counts, ["name"], "left").select(
        "site_id",
        "name",
        is_blank_name.alias("bad_name"),
        (~is_valid_position("lat", "lon")).alias("bad_position"),
        F.coalesce(F.col("same") - 1, F.lit(0)).alias("namesakes"),
        F.coalesce(F.col("alike") - F.col("same"), F.lit(0)).alias("near_namesakes"),
    )


def find_reporting_gaps(sites: DataFrame, air: DataFrame) -> DataFrame:
    """Return the date ranges with no air quality readings for each catalog city, within the feed's date range.

    Gaps are derived from consecutive reporting dates, which avoids cross joining cities with a calendar.
    """
    min_date, max_date = (
        F.lit(day).cast("date") for day in air.agg(F.min("ds"), F.max("ds")).first()
    )
    reported_dates = air.select("city_name", "ds", F.lit(False).alias("listed"))
    # A sentinel row on the day after the feed's last date closes each catalog city's trailing gap.
    sentinels = sites.select("name", F.date_add(max_date, 1), F.lit(True))
    city_window = Window.partitionBy("city_name").orderBy("ds")
    unbounded_window = city_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    intervals = (
        filter_valid_city(reported_dates.union(sentinels))
        .distinct()
        .select(
            "city_name",
            F.coalesce(F.date_add(F.lag("ds").over(city_window), 1), min_date).alias(
                "gap_start"
            ),
            F.date_sub("ds", 1).alias("gap_end"),
            F.max("listed").over(unbounded_window).alias("listed"),
        )
    )
    gaps = intervals.withColumn("gap_days", F.date_diff("gap_end", "gap_start") + 1)
    return gaps.where(F.col("listed") & (F.col("gap_days") > 0)).drop("listed")


def compute_position_drift(sites: DataFrame, air: DataFrame) -> DataFrame:
    """Count readings per city and reported position, and join the nearest catalog site with the same name."""
    reported_positions = (
        filter_valid_city(air)
        .where(is_valid_position())
        .groupBy("city_name", "latitude", "longitude")
        .agg(F.count_distinct("air_id").alias("readings"))
    )
    catalog_positions = (
        filter_valid_city(sites.withColumnRenamed("name", "city_name"))
        .where(is_valid_position("lat", "lon"))
        .groupBy("city_name", "lat", "lon")
        .agg(F.min("site_id").alias("site_id"))
    )
    return join_nearest_point(
        reported_positions, catalog_positions, ["city_name"], F.col("site_id")
    )

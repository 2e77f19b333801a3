"""Geospatial aggregations for pollution maps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.analytics.scopes import summarize_by_scope
from hazecast.functions.geo import grid_cell, is_valid_position
from hazecast.functions.numbers import finite_or_null, is_finite
from hazecast.operators.components import connected_components
from hazecast.operators.spatial import aggregate_within_radius
from hazecast.operators.versions import deduplicate_by_id
from hazecast.workspace import materialize

FINEST_CELL_DEGREES = 0.25
# Cell size at each zoom level as a multiple of the finest cell size: 16, 4, 1 and 0.25 degrees.
ZOOM_FACTORS = (64, 16, 4, 1)

_NUM_LON_CELLS = int(360 / FINEST_CELL_DEGREES)


def _filter_mappable_readings(air: DataFrame) -> DataFrame:
    return air.where(is_finite("value") & is_valid_position())


def city_map(scored: DataFrame) -> DataFrame:
    """Return each city's mean, maximum and latest PM2.5 with its latest valid location."""
    recency_key = F.struct("timestamp_utc", "row_id")
    latest_reading = F.struct(
        F.col("value").alias("latest_value"), F.col("timestamp_utc").alias("latest_utc")
    )
    location = F.struct(
        F.col("latitude").alias("location_lat"),
        F.col("longitude").alias("location_lon"),
    )
    city_stats_df = (
        scored.where(is_finite("value"))
        .groupBy("city_name")
        .agg(
            F.count("*").alias("readings"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
            F.avg(finite_or_null("pm10")).alias("mean_pm10"),
            F.max_by(latest_reading, recency_key).alias("latest"),
            F.max_by(location, F.when(is_valid_position(), recency_key)).alias("place"),
        )
    )
    return city_stats_df.select("*", "latest.*", "place.*").drop("latest", "place")


def map_by_scope(scored: DataFrame) -> DataFrame:
    """Compute mean and maximum PM2.5 overall, per run date and per city.

    Each city uses its latest valid location by run date, with ties broken by highest latitude, then longitude.
    """
    latest_location = F.max(
        F.when(is_valid_position(), F.struct("run_date", "latitude", "longitude"))
    )
    summary_df = summarize_by_scope(
        scored.where(is_finite("value")).withColumn("run_date", F.col("ds")),
        F.count("*").alias("readings"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        latest_location.alias("place"),
    )
    city_location = F.when(F.col("scope") == "city", F.col("place"))
    return summary_df.withColumns(
        {
            "location_lat": city_location["latitude"],
            "location_lon": city_location["longitude"],
        }
    ).drop("place")


def grid_map(air: DataFrame, zoom_factors: Sequence[int] = ZOOM_FACTORS) -> DataFrame:
    """Compute reading and city counts and the mean and maximum PM2.5 per zoom level and non-empty grid cell.

    Readings are aggregated once per city at the finest resolution, then rolled up to each zoom level.
    """
    cell_cols = ["lat_cell", "lon_cell"]
    readings_df = _filter_mappable_readings(air).withColumns(
        grid_cell(FINEST_CELL_DEGREES)
    )
    base_grid_df = (
        deduplicate_by_id(
            readings_df.select("air_id", "city_name", *cell_cols, "value"), "air_id"
        )
        .groupBy("city_name", *cell_cols)
        .agg(
            F.count("*").alias("readings"),
            F.sum("value").alias("total"),
            F.max("value").alias("peak"),
        )
    )
    zoom_levels_df = base_grid_df.select(
        "*", F.posexplode(F.lit(list(zoom_factors))).alias("zoom", "factor")
    ).withColumns(
        {name: F.floor(F.col(name) / F.col("factor")).cast("int") for name in cell_cols}
    )
    return zoom_levels_df.groupBy("zoom", *cell_cols).agg(
        F.sum("readings").alias("readings"),
        F.count_distinct("city_name").alias("cities"),
        (F.sum("total") / F.sum("readings")).alias("mean_value"),
        F.max("peak").alias("max_value"),
    )


def summarize_pollution_near_sites(
    sites: DataFrame, air: DataFrame, radius_m: int = 25_000
) -> DataFrame:
    """Aggregate PM2.5 readings within `radius_m` of each site with valid coordinates, regardless of city name."""
    valid_sites_df = sites.where(is_valid_position("lat", "lon")).select(
        "site_id",
        "name",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
    )
    readings_df = _filter_mappable_readings(air).select(
        "air_id",
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        "value",
    )
    return aggregate_within_radius(
        valid_sites_df, deduplicate_by_id(readings_df, "air_id"), radius_m
    ).select(
        "site_id",
        "name",
        "readings",
        F.try_divide("total", "readings").alias("mean_value"),
        F.col("peak").alias("max_value"),
    )


def hotspot_regions(air: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Return each cell with mean PM2.5 above `threshold`, along with its region's first cell and cell count.

    Cells that share a side or corner belong to the same region, including across the antimeridian. Contiguous
    east-west strips are collapsed to single nodes first, which shrinks the graph for connected components.
    """
    strips_df = materialize(_polluted_strips(air, threshold))
    # Within a grid row, the eastward offset can only reach another strip across the antimeridian.
    offsets = F.array(
        *(
            F.array(F.lit(d_lat), F.lit(d_lon))
            for d_lat, d_lon in ((0, 1), (1, -1), (1, 0), (1, 1))
        )
    )
    neighbours_df = strips_df.withColumn("step", F.explode(offsets)).select(
        (F.col("lat_cell") + F.col("step")[0]).alias("lat_cell"),
        _wrap_lon_cell(F.col("lon_cell") + F.col("step")[1]).alias("lon_cell"),
        F.col("node").alias("other"),
    )
    components_df = connected_components(
        strips_df.join(neighbours_df, ["lat_cell", "lon_cell"])
    )
    cells_df = strips_df.join(components_df, "node", "left").withColumn(
        "region", F.coalesce("component", "node")
    )
    regions_df = cells_df.groupBy("region").agg(
        F.min("lat_cell").alias("region_lat_cell"),
        F.min_by("lon_cell", _cell_id()).alias("region_lon_cell"),
        F.count("*").alias("region_cells"),
    )
    return cells_df.join(regions_df, "region").drop("region", "node", "component")


def _wrap_lon_cell(lon_cell: Column) -> Column:
    half_width = _NUM_LON_CELLS // 2
    return F.pmod(lon_cell + half_width, F.lit(_NUM_LON_CELLS)) - half_width


def _cell_id() -> Column:
    """Return a row-major cell ID, ordered south to north, then west to east."""
    return F.col("lat_cell") * _NUM_LON_CELLS + F.col("lon_cell")


def _polluted_strips(air: DataFrame, threshold: float) -> DataFrame:
    """Return polluted cells, with `node` set to the ID of the westernmost cell in each contiguous strip."""
    readings_df = _filter_mappable_readings(air).withColumns(
        grid_cell(FINEST_CELL_DEGREES)
    )
    readings_df = readings_df.select(
        "air_id",
        "lat_cell",
        _wrap_lon_cell(F.col("lon_cell")).alias("lon_cell"),
        "value",
    )
    polluted_df = (
        deduplicate_by_id(readings_df, "air_id")
        .groupBy("lat_cell", "lon_cell")
        .agg(F.avg("value").alias("mean_value"))
        .where(F.round("mean_value", 6) > threshold)
    )
    grid_row_window = Window.partitionBy("lat_cell").orderBy("lon_cell")
    is_contiguous = (
        F.lag("lon_cell").over(grid_row_window).eqNullSafe(F.col("lon_cell") - 1)
    )
    strip_starts_df = polluted_df.withColumn("node", F.when(~is_contiguous, _cell_id()))
    return strip_starts_df.withColumn("node", F.max("node").over(grid_row_window))

"""Queries that build the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.analytics import accuracy, correlation, health, maps, sketches, trends
from hazecast.sources.lake import Lake
from hazecast.sources.tables import Tables


def pollution_map_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's coordinates and its mean, peak and latest PM2.5."""
    return maps.city_map(Tables(spark, data_dir).read("scored_archive"))


def pollution_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all air readings into global grid cells at four zoom levels."""
    return maps.grid_map(Tables(spark, data_dir).air())


def pollution_near_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pollution measured within 25 km of each catalog site."""
    tables = Tables(spark, data_dir)
    return maps.summarize_pollution_near_sites(tables.read("sites"), tables.air())


def pollution_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent polluted grid cells into connected regions of any size."""
    return maps.hotspot_regions(Tables(spark, data_dir).air())


def city_pollution_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily PM2.5 and its seven-day moving average."""
    return trends.compute_city_trend(Tables(spark, data_dir).air())


def top_polluted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most polluted cities of each run date, with their place the day before."""
    return trends.rank_most_polluted_cities(Tables(spark, data_dir).air())


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes of consecutive polluted days per city, with their wind conditions."""
    return trends.detect_pollution_episodes(*Tables(spark, data_dir).feeds())


def pollution_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect polluted readings that exceed three times their city's baseline from the preceding week."""
    return trends.detect_spikes(Tables(spark, data_dir).air())


def air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily air quality index and health category from both pollutants."""
    return health.compute_daily_aqi(Tables(spark, data_dir).air())


def approx_pollution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of both pollutants, per day and overall."""
    return sketches.pollution_percentiles(Tables(spark, data_dir).air())


def approx_reporting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting and polluted city counts per day, per week and overall from stored daily sketches."""
    sketch_table = Lake.temporary(spark).table(sketches.CITY_SKETCHES)
    sketch_table.replace(sketches.daily_city_sketches(Tables(spark, data_dir).air()))
    return sketches.count_cities(sketch_table.read())


def correlation_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city's pollution with temperature and wind."""
    return correlation.city_correlations(Tables(spark, data_dir).read("scored_archive"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlations of both pollutants with temperature, wind and rain over all days."""
    return correlation.pair_correlations(*Tables(spark, data_dir).feeds())


def lagged_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate PM2.5 with temperature, wind and rain at daily lags."""
    return correlation.lagged_correlations(*Tables(spark, data_dir).feeds())


def pollution_by_wind_and_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PM2.5 by wind band in wet and dry conditions to show dispersion and washout."""
    return correlation.wind_and_rain_effect(*Tables(spark, data_dir).feeds())


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored models' in-sample accuracy overall, per run date and per city."""
    return accuracy.accuracy_by_scope(Tables(spark, data_dir).read("scored_archive"))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measured and predicted PM2.5 by prediction decile."""
    return accuracy.calibration(Tables(spark, data_dir).read("scored_archive"))


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's twenty readings with the largest residuals, e.g. from smoke events or faulty sensors."""
    return accuracy.largest_residuals(Tables(spark, data_dir).read("scored_archive"))

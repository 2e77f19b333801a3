"""Correlations between pollutants and weather factors."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.analytics.scopes import summarize_by_scope
from hazecast.catalog import DAILY_FEATURES, POLLUTANTS, WEATHER_FACTORS
from hazecast.functions.numbers import (
    clamp_correlation,
    finite_or_null,
    is_finite,
    pearson,
    stable_mean,
    has_multiple_values,
    weighted_mean,
)
from hazecast.operators.filters import filter_complete_cases, filter_valid_city
from hazecast.operators.pairs import CITY_DAY, aggregate_feeds
from hazecast.operators.ranking import running_totals, summarize_histogram
from hazecast.operators.skew import lookup_join
from hazecast.operators.versions import deduplicate_by_id
from hazecast.workspace import materialize

WIND_BAND_KMH = 5
MAX_WIND_BAND_KMH = 40

_MEASURES = (*POLLUTANTS.values(), *WEATHER_FACTORS)
_METHODS = ("pearson", "spearman")


def _build_struct(**fields: Column | str | int) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def city_correlations(scored: DataFrame) -> DataFrame:
    """Compute the complete pair count and Pearson correlation per city, pollutant and weather factor."""
    correlation_structs = [
        _build_struct(
            pollutant=pollutant,
            factor=factor,
            pairs=F.count_if(is_finite(column, factor)),
            pearson=pearson(column, factor),
        )
        for (pollutant, column), factor in product(POLLUTANTS.items(), DAILY_FEATURES)
    ]
    return (
        scored.groupBy("city_name")
        .agg(F.array(*correlation_structs).alias("cells"))
        .select("city_name", F.inline("cells"))
    )


def correlations_by_scope(scored: DataFrame) -> DataFrame:
    """Compute the Pearson correlations of PM2.5 with temperature and wind speed overall, per run date and per city."""
    correlations = (
        pearson("value", factor).alias(f"pearson_{factor}") for factor in DAILY_FEATURES
    )
    return summarize_by_scope(scored.where(is_finite("value")), *correlations)


def lagged_correlations(
    air: DataFrame, weather: DataFrame, max_lag_days: int = 3
) -> DataFrame:
    """Correlate cities' daily mean PM2.5 with each factor's daily mean, lagged by 0 to `max_lag_days` days."""
    daily_df = aggregate_feeds(
        deduplicate_by_id(
            filter_valid_city(air).select("air_id", *CITY_DAY, "value"), "air_id"
        ),
        deduplicate_by_id(
            filter_valid_city(weather).select(
                "weather_id", *CITY_DAY, *WEATHER_FACTORS
            ),
            "weather_id",
        ),
        CITY_DAY,
        *(
            stable_mean(finite_or_null(name)).alias(name)
            for name in ("value", *WEATHER_FACTORS)
        ),
    )
    factor_lags = list(product(WEATHER_FACTORS, range(max_lag_days + 1)))
    city_window = Window.partitionBy("city_name").orderBy(F.unix_date("ds"))
    lagged_values = F.array(
        *(
            F.max(factor).over(city_window.rangeBetween(-lag, -lag))
            for factor, lag in factor_lags
        )
    )
    correlations_df = (
        daily_df.select("value", lagged_values.alias("levels"))
        .select("value", F.posexplode("levels").alias("cell", "level"))
        .groupBy("cell")
        .agg(
            F.count_if(is_finite("value", "level")).alias("pairs"),
            pearson("value", "level").alias("pearson"),
        )
    )
    labels = F.array(
        *(_build_struct(factor=factor, lag_days=lag) for factor, lag in factor_lags)
    )
    labels_df = air.sparkSession.range(1).select(
        F.posexplode(labels).alias("cell", "label")
    )
    return (
        labels_df.join(correlations_df, "cell", "left")
        .fillna({"pairs": 0})
        .select("label.*", "pairs", "pearson")
    )


def pair_correlations(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute Pearson and exact Spearman correlations per pollutant and factor over all air-weather pairs.

    The pairs are never materialized. Means and ranks weight each reading by its number of matches,
    and within a city and day, the sum of pairwise products equals the product of the two sides' sums.
    """
    readings_df = (
        filter_valid_city(air)
        .select(*CITY_DAY, *POLLUTANTS.values())
        .unionByName(
            filter_valid_city(weather).select(*CITY_DAY, *WEATHER_FACTORS),
            allowMissingColumns=True,
        )
    )
    z_scores_df = lookup_join(
        _unpivot_measures(readings_df, *CITY_DAY),
        materialize(_compute_z_scores(readings_df)),
        ["measure", "level"],
    )

    def sum_for_measure(measure: str, expr: Column) -> Column:
        return F.sum(F.when(F.col("measure") == measure, expr))

    sum_exprs, correlation_structs = [], []
    for (pollutant, column), factor in product(POLLUTANTS.items(), WEATHER_FACTORS):
        aliases = {
            metric: f"{metric}_{column}_{factor}" for metric in ("pairs", *_METHODS)
        }
        sum_exprs.append(
            (
                sum_for_measure(column, F.lit(1)) * sum_for_measure(factor, F.lit(1))
            ).alias(aliases["pairs"])
        )
        for method in _METHODS:
            pollutant_z = F.col(f"{method}_{factor}")
            factor_z = F.col(f"{method}_{column}")
            sum_exprs.append(
                (
                    sum_for_measure(column, pollutant_z)
                    * sum_for_measure(factor, factor_z)
                ).alias(aliases[method])
            )
        pair_count = F.sum(aliases["pairs"])
        correlations = {
            method: clamp_correlation(F.sum(aliases[method]) / pair_count)
            for method in _METHODS
        }
        correlation_structs.append(
            _build_struct(
                pollutant=pollutant,
                factor=factor,
                pairs=F.coalesce(pair_count, F.lit(0)),
                **correlations,
            )
        )
    return (
        z_scores_df.groupBy(*CITY_DAY)
        .agg(*sum_exprs)
        .agg(F.array(*correlation_structs).alias("cells"))
        .select(F.inline("cells"))
    )


def _unpivot_measures(readings_df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the measure columns into `measure` and `level`, keeping only finite values."""
    return readings_df.unpivot(
        list(id_cols), list(_MEASURES), "measure", "level"
    ).where(is_finite("level"))


def _compute_z_scores(readings_df: DataFrame) -> DataFrame:
    """Compute z-scores per `measure` and `level`, weighted by the pair count with each other measure.

    `pearson_<other>` is the z-score of the value, and `spearman_<other>` is the z-score of its rank.
    """
    weight_cols = {other: f"weight_{other}" for other in _MEASURES}
    counts_df = readings_df.groupBy(*CITY_DAY).agg(
        *(
            F.count_if(is_finite(other)).alias(weight)
            for other, weight in weight_cols.items()
        )
    )
    histogram_df = (
        _unpivot_measures(
            lookup_join(readings_df, counts_df, CITY_DAY), *weight_cols.values()
        )
        .groupBy("measure", "level")
        .agg(*(F.sum(weight).alias(weight) for weight in weight_cols.values()))
    )
    cumulative_cols = {
        f"reached_{other}": weight for other, weight in weight_cols.items()
    }
    ranked_df = running_totals(histogram_df, ["measure"], ["level"], **cumulative_cols)
    scores = {f"pearson_{other}": F.col("level") for other in _MEASURES}
    scores |= {
        f"spearman_{other}": F.col(f"reached_{other}") - F.col(weight_cols[other]) / 2
        for other in _MEASURES
    }
    ranked_df = materialize(ranked_df.withColumns(scores))
    score_weights = {
        f"{method}_{other}": weight_cols[other]
        for method, other in product(_METHODS, _MEASURES)
    }

    # The statistics have one row per measure, so they are small enough to broadcast.
    means_df = ranked_df.groupBy("measure").agg(
        *(
            weighted_mean(score, weight).alias(f"mean_{score}")
            for score, weight in score_weights.items()
        )
    )
    centred_df = ranked_df.join(F.broadcast(means_df), "measure").withColumns(
        {score: F.col(score) - F.col(f"mean_{score}") for score in scores}
    )

    def weighted_stddev(score: str, weight: str) -> Column:
        paired_level = F.when(F.col(weight) > 0, F.col("level"))
        return F.when(
            has_multiple_values(paired_level),
            F.sqrt(weighted_mean(F.col(score) ** 2, weight)),
        ).alias(f"sd_{score}")

    stddevs_df = centred_df.groupBy("measure").agg(
        *(weighted_stddev(score, weight) for score, weight in score_weights.items())
    )
    return centred_df.join(F.broadcast(stddevs_df), "measure").select(
        "measure",
        "level",
        *(F.try_divide(score, f"sd_{score}").alias(score) for score in scores),
    )


def wind_and_rain_effect(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute pair and city counts and the mean, exact median and maximum PM2.5 per wind band and rain flag.

    Weather is pre-aggregated to counts per city, day and band, so each air reading joins to at most a few rows.
    """
    band_cols = ["wind_from", "rainy"]
    wind_from = (
        F.floor(F.least("windspeed", F.lit(MAX_WIND_BAND_KMH)) / WIND_BAND_KMH)
        * WIND_BAND_KMH
    )
    weather_counts_df = materialize(
        filter_complete_cases(weather, ["windspeed", "precipitation"])
        .where(F.col("windspeed") >= 0)
        .groupBy(
            *CITY_DAY,
            wind_from.cast("int").alias("wind_from"),
            (F.col("precipitation") > 0).alias("rainy"),
        )
        .agg(F.count("*").alias("weight"))
    )
    readings_df = filter_complete_cases(air, ["value"]).select(*CITY_DAY, "value")
    grouped_values = lookup_join(readings_df, weather_counts_df, CITY_DAY).groupBy(
        *band_cols, "value"
    )
    band_stats_df = summarize_histogram(
        grouped_values.agg(F.sum("weight").alias("weight")),
        band_cols,
        F.max("value").alias("max_value"),
    )
    matched_df = weather_counts_df.join(
        readings_df.select(*CITY_DAY).distinct(), list(CITY_DAY)
    )
    city_counts_df = matched_df.groupBy(*band_cols).agg(
        F.count_distinct("city_name").alias("cities")
    )
    return band_stats_df.join(city_counts_df, band_cols).select(
        *band_cols,
        F.col("total").alias("pairs"),
        "cities",
        "mean_value",
        "median_value",
        "max_value",
    )

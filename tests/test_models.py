"""Test the models against NumPy reference implementations that use the fully expanded air-weather pairs."""

import numpy as np
import pandas as pd
import pytest

from hazecast.models import linear, robust
from hazecast.models.forest import fit_random_forest
from hazecast.models.prediction import LINEAR, predict_pollutant
from hazecast.operators.pairs import training_points
from hazecast.plans import lake_jobs, modelling, sql
from hazecast.sources.tables import Tables
from tests.numpy_models import (
    assert_valid_daily_forest_predictions,
    fit_least_squares,
    predict,
    r_squared,
    rmse,
)
from tests.support import (
    SMALL_TASK_CONF,
    assert_same_rows,
    day,
    create_df,
    utc_timestamp,
    run_sql,
    view,
    write_tables,
)

TEMP_WIND_FEATURES = ["temperature", "windspeed"]
ALL_WEATHER_FEATURES = [*TEMP_WIND_FEATURES, "precipitation"]
PAIR_KEY_COLUMNS = ["ds", "city_name", "air_id", "weather_id"]


def load_complete_pairs(data_dir: str, measures: list[str]) -> pd.DataFrame:
    pairs = view(data_dir, "pairs").to_pandas()
    return pairs[np.isfinite(pairs[measures]).all(axis=1)]


def to_tuples(df: pd.DataFrame, columns: list[str]):
    return df[columns].itertuples(index=False, name=None)


def write_one_pair_per_city(output_dir, rows: list[tuple]) -> str:
    """Write air and weather tables from (day, PM2.5, temperature, windspeed, precipitation) tuples."""
    air, weather = [], []
    for i, (day_number, value, *feature_values) in enumerate(rows):
        common_fields = dict(
            ds=day(day_number),
            fetched_at=utc_timestamp(day_number),
            city_name=f"City {i}",
        )
        air.append(dict(common_fields, air_id=i, current=dict(pm2_5=value, pm10=value)))
        weather.append(
            dict(
                common_fields,
                weather_id=i,
                current_weather=dict(zip(ALL_WEATHER_FEATURES, feature_values)),
            )
        )
    return write_tables(output_dir, raw_air=air, raw_weather=weather)


def test_daily_forests_score_same_rows_as_linear_job(spark, data_dir):
    scored = lake_jobs.combine_and_predict(spark, data_dir)
    expected = view(
        data_dir,
        f"""(SELECT {", ".join(scored.columns[:-1])} FROM pairs WHERE ds NOT IN (SELECT ds FROM complete_pairs)
             OR isfinite(value) AND isfinite(temperature) AND isfinite(windspeed))""",
    )
    assert_same_rows(scored.drop("prediction"), expected)
    assert (
        assert_valid_daily_forest_predictions(
            scored.toArrow().to_pandas(), least_pairs=500
        )
        >= 5
    )


def test_single_forest_predicts_pm10(spark, data_dir):
    scored = modelling.predict_pm10_with_rain(spark, data_dir).toArrow().to_pandas()
    columns = [*PAIR_KEY_COLUMNS, "pm10", *ALL_WEATHER_FEATURES]
    assert_same_rows(
        to_tuples(scored, columns),
        to_tuples(
            load_complete_pairs(data_dir, ["pm10", *ALL_WEATHER_FEATURES]), columns
        ),
    )
    assert scored.groupby(ALL_WEATHER_FEATURES).prediction.nunique().max() == 1
    linear_predictions = predict(
        fit_least_squares(scored, "pm10", ALL_WEATHER_FEATURES),
        scored,
        ALL_WEATHER_FEATURES,
    )
    assert r_squared(scored.pm10, scored.prediction) >= 0.8 * r_squared(
        scored.pm10, linear_predictions
    )


def test_linear_prediction_supports_any_pollutant(spark, awkward_dir):
    air, weather = Tables(spark, awkward_dir).feeds()
    air = air.select("ds", "city_name", "pm10")
    weather = weather.select("ds", "city_name", *ALL_WEATHER_FEATURES)
    scored = (
        predict_pollutant(air, weather, "pm10", ALL_WEATHER_FEATURES, LINEAR)
        .toArrow()
        .to_pandas()
    )
    fit = fit_least_squares(
        load_complete_pairs(awkward_dir, ["pm10", *ALL_WEATHER_FEATURES]),
        "pm10",
        ALL_WEATHER_FEATURES,
    )
    assert scored.prediction.to_numpy() == pytest.approx(
        predict(fit, scored, ALL_WEATHER_FEATURES)
    )


def test_each_day_is_scored_by_its_own_forest(spark, tmp_path):
    rows = [
        (day_number, 10.0 * day_number, float(city), 1.0, 0.0)
        for day_number in (1, 2, 3)
        for city in range(30)
    ]
    input_dir = write_one_pair_per_city(tmp_path, [*rows, (4, 5.0, None, 1.0, 0.0)])
    scored = (
        lake_jobs.combine_and_predict(spark, input_dir)
        .select("ds", "prediction")
        .distinct()
    )
    assert_same_rows(
        scored, [(day(1), 10.0), (day(2), 20.0), (day(3), 30.0), (day(4), 0.0)]
    )


def test_forest_has_ten_shallow_trees_and_is_deterministic(spark, sample_dir):
    points = training_points(
        *Tables(spark, sample_dir).feeds(), "value", TEMP_WIND_FEATURES
    )
    first_model, second_model = (
        fit_random_forest(points, TEMP_WIND_FEATURES).stages[-1] for _ in range(2)
    )
    assert (
        len(first_model.trees) == 10
        and max(tree.depth for tree in first_model.trees) == 5
    )
    assert first_model.featureImportances.toArray() == pytest.approx(
        second_model.featureImportances.toArray()
    )


@pytest.mark.parametrize(
    "query", [lake_jobs.backfill_from_raw, modelling.forest_holdout_predictions]
)
def test_predictions_are_independent_of_partitioning(spark, sample_dir, query):
    other_session = spark.newSession()
    partition_conf = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxPartitionBytes": 9000,
    }
    for name, value in (SMALL_TASK_CONF | partition_conf).items():
        other_session.conf.set(name, value)
    assert_same_rows(
        query(other_session, sample_dir).toArrow(), query(spark, sample_dir)
    )


def test_forest_generalises_to_holdout_days(spark, data_dir):
    pairs = load_complete_pairs(data_dir, ["value", *TEMP_WIND_FEATURES])
    is_holdout = pairs.ds.isin(sorted(set(pairs.ds))[-7:])
    scored = modelling.forest_holdout_predictions(spark, data_dir).toArrow().to_pandas()
    columns = [*PAIR_KEY_COLUMNS, "value", *TEMP_WIND_FEATURES]
    assert_same_rows(to_tuples(scored, columns), to_tuples(pairs[is_holdout], columns))
    linear_predictions = predict(
        fit_least_squares(pairs[~is_holdout], "value", TEMP_WIND_FEATURES),
        scored,
        TEMP_WIND_FEATURES,
    )
    assert rmse(scored.value, scored.prediction) <= 1.15 * rmse(
        scored.value, linear_predictions
    )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [(1, 10.0, float(i), 1.0, 0.0) for i in range(40)]
    rows += [(day_number, 1e6, 5.0, 1.0, 0.0) for day_number in range(2, 9)]
    scored = modelling.forest_holdout_predictions(
        spark, write_one_pair_per_city(tmp_path, rows)
    )
    assert_same_rows(scored.select("prediction"), [(10.0,)] * 7)


def test_holdout_falls_back_to_placeholder_without_training_days(spark, tmp_path):
    scored = modelling.forest_holdout_predictions(
        spark, write_one_pair_per_city(tmp_path, [(1, 9.0, 1.0, 2.0, 0.0)])
    )
    assert_same_rows(scored.select("value", "prediction"), [(9.0, 0.0)])


def test_cross_validation(spark, data_dir):
    pairs = load_complete_pairs(data_dir, ["value", *TEMP_WIND_FEATURES])
    folds = pairs.ds.to_numpy("datetime64[D]").astype(int) % 5
    results = modelling.model_choice_by_folds(spark, data_dir).collect()
    assert sorted(row.fold for row in results) == sorted(set(folds))
    for row in results:
        test = pairs[folds == row.fold]
        train = pairs[folds != row.fold]
        linear_predictions = predict(
            fit_least_squares(train, "value", TEMP_WIND_FEATURES),
            test,
            TEMP_WIND_FEATURES,
        )
        assert row.test_pairs == len(test)
        assert row.rmse_mean == pytest.approx(
            rmse(test.value, train.value.mean()), rel=1e-9
        )
        assert row.rmse_linear == pytest.approx(
            rmse(test.value, linear_predictions), rel=1e-9
        )
        assert row.rmse_forest <= 1.15 * row.rmse_linear
        assert row.winner == (
            "forest" if row.rmse_forest < row.rmse_linear else "linear"
        )


def test_single_fold_has_null_error_metrics(spark, tmp_path):
    results = modelling.model_choice_by_folds(
        spark, write_one_pair_per_city(tmp_path, [(1, 9.0, 1.0, 2.0, 0.0)])
    )
    assert_same_rows(results.drop("fold"), [(1, None, None, None, None)])


def test_linear_models_match_reference_for_both_pollutants(spark, data_dir):
    expected = []
    for pollutant, label in (("pm2_5", "value"), ("pm10", "pm10")):
        for features in (TEMP_WIND_FEATURES, ALL_WEATHER_FEATURES):
            pairs = load_complete_pairs(data_dir, [label, *features])
            fit = fit_least_squares(pairs, label, features)
            fitted = predict(fit, pairs, features)
            scores = rmse(pairs[label], fitted), r_squared(pairs[label], fitted)
            expected.append(
                (
                    pollutant,
                    features == ALL_WEATHER_FEATURES,
                    len(pairs),
                    *[*fit, None][:4],
                    *scores,
                )
            )
    assert_same_rows(modelling.linear_model_fit(spark, data_dir), expected)


def test_least_squares_is_numerically_stable_with_large_offsets(spark):
    rows = [
        (1e8 + x, 1e8 + z, 3.0 * x - 2.0 * z, 1 + x % 3, 0.0)
        for x in range(8)
        for z in range(8)
    ]
    points = create_df(
        spark, "a double, b double, label double, weight bigint, spread double", rows
    )
    fit = linear.fit_least_squares(points, [], ["a", "b"]).first()
    assert (fit.b_a, fit.b_b, fit.r2) == pytest.approx((3, -2, 1), rel=1e-7)


def test_collinear_features_still_produce_fitted_values(spark, tmp_path):
    rows = [(1, 2.0 * x + 1, x * 0.1, x * 0.3, 0.0) for x in range(12)] + [
        (2, 7.5, 1.0, 1.0, 0.0)
    ]
    input_dir = write_one_pair_per_city(tmp_path, rows)
    scored = modelling.linear_daily_predictions(spark, input_dir)
    assert_same_rows(
        scored.select("air_id", "prediction"),
        [(air_id, row[1]) for air_id, row in enumerate(rows)],
    )
    with_rain = modelling.linear_model_fit(spark, input_dir).where("with_rain")
    assert_same_rows(
        with_rain.select("pairs", "intercept", "rmse"), [(13, None, None)] * 2
    )


def test_feature_importance(spark, data_dir):
    pairs = load_complete_pairs(data_dir, ["value", *ALL_WEATHER_FEATURES])

    def compute_r2(features: list[str]) -> float:
        return r_squared(
            pairs.value,
            predict(fit_least_squares(pairs, "value", features), pairs, features),
        )

    actual = modelling.weather_feature_importance(spark, data_dir).toArrow().to_pandas()
    expected = [
        (
            name,
            compute_r2([name]),
            compute_r2(sorted(set(ALL_WEATHER_FEATURES) - {name})),
        )
        for name in ALL_WEATHER_FEATURES
    ]
    assert_same_rows(to_tuples(actual, ["factor", "r2_alone", "r2_without"]), expected)
    assert (
        actual.forest_importance.min() >= 0
        and actual.forest_importance.sum() == pytest.approx(1)
    )


def test_constant_feature_has_zero_importance(spark, tmp_path):
    rows = [(1, float(wind), 20.0, float(wind), 0.0) for wind in range(30)]
    actual = modelling.weather_feature_importance(
        spark, write_one_pair_per_city(tmp_path, rows)
    )
    expected = [
        ("temperature", 0.0, 1.0, 0.0),
        ("windspeed", 1.0, 0.0, 1.0),
        ("precipitation", 0.0, 1.0, 0.0),
    ]
    assert_same_rows(actual, expected)


def test_feature_importance_is_empty_for_constant_label(spark, tmp_path):
    rows = [(1, 0.1, float(i), float(i % 4), 0.0) for i in range(30)]
    assert modelling.weather_feature_importance(
        spark, write_one_pair_per_city(tmp_path, rows)
    ).isEmpty()


def fit_huber_irls(pairs: pd.DataFrame) -> tuple:
    weights = np.ones(len(pairs))
    for _ in range(300):
        fit = fit_least_squares(pairs, "value", TEMP_WIND_FEATURES, weights)
        abs_residuals = np.abs(
            pairs.value.to_numpy() - predict(fit, pairs, TEMP_WIND_FEATURES)
        )
        weights = 5 / np.maximum(abs_residuals, 5)
    return (
        len(pairs),
        *fit,
        np.where(
            abs_residuals <= 5, abs_residuals**2 / 2, 5 * (abs_residuals - 2.5)
        ).mean(),
    )


def test_robust_fit_minimises_the_huber_loss(spark, data_dir):
    expected = fit_huber_irls(
        load_complete_pairs(data_dir, ["value", *TEMP_WIND_FEATURES])
    )
    assert_same_rows(
        modelling.robust_linear_fit(spark, data_dir), [expected], tolerance=1e-7
    )


def test_robust_fit_matches_reference_without_materialising_hot_key_pairs(
    spark, tmp_path, tiny_tasks
):
    rng = np.random.default_rng(0)
    air = []
    weather = []
    for i in range(260):
        common_fields = dict(ds=day(1), city_name="Crowded" if i < 200 else f"City {i}")
        air.append(
            dict(
                common_fields, current=dict(pm2_5=round(30 + 8 * rng.standard_t(2), 1))
            )
        )
        weather.append(
            dict(
                common_fields,
                current_weather=dict(
                    zip(TEMP_WIND_FEATURES, rng.integers(20, size=2).astype(float))
                ),
            )
        )
    input_dir = write_tables(tmp_path, raw_air=air, raw_weather=weather)
    assert (
        robust._prepare_training_pairs(
            *Tables(spark, input_dir).feeds(), "value", TEMP_WIND_FEATURES
        ).points.count()
        == 60
    )
    expected = fit_huber_irls(
        load_complete_pairs(input_dir, ["value", *TEMP_WIND_FEATURES])
    )
    assert_same_rows(
        modelling.robust_linear_fit(spark, input_dir), [expected], tolerance=1e-7
    )


def test_robust_fit_is_insensitive_to_outliers(spark, tmp_path):
    rows = [
        (1, 30.0 + 2 * x - z, float(x), float(z), 0.0)
        for x in range(15)
        for z in range(15)
    ]
    input_dir = write_one_pair_per_city(tmp_path, rows + [(1, 1e7, 14.0, 0.0, 0.0)] * 3)
    fit = modelling.robust_linear_fit(spark, input_dir)
    assert_same_rows(
        fit,
        [
            fit_huber_irls(
                load_complete_pairs(input_dir, ["value", *TEMP_WIND_FEATURES])
            )
        ],
        tolerance=1e-7,
    )
    assert (fit.first().b_temperature, fit.first().b_windspeed) == pytest.approx(
        (2, -1), abs=0.05
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 6, replace=False
    )
    for _ in range(60):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster_id].mean(axis=0)
                for cluster_id in np.unique(assignments)
            ]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_regime_centroids_converge_with_cost_close_to_reference(spark, data_dir):
    pairs = load_complete_pairs(data_dir, ["value", *ALL_WEATHER_FEATURES])
    regimes = modelling.weather_regimes(spark, data_dir).toArrow().to_pandas()
    regimes = regimes.sort_values(["windspeed", "temperature", "precipitation"])
    assert regimes.regime.tolist() == [1, 2, 3, 4, 5, 6]

    scale = pairs[ALL_WEATHER_FEATURES].std(ddof=0).to_numpy()
    points = pairs[ALL_WEATHER_FEATURES].to_numpy() / scale
    centroids = regimes[ALL_WEATHER_FEATURES].to_numpy() / scale
    sq_distances = squared_distances(points, centroids)
    for cluster_id, regime in enumerate(regimes.itertuples()):
        in_cluster = sq_distances.argmin(axis=1) == cluster_id
        assert regime.pairs == in_cluster.sum()
        assert regime.mean_value == pytest.approx(pairs.value[in_cluster].mean())
        assert (
            np.linalg.norm(points[in_cluster].mean(axis=0) - centroids[cluster_id])
            <= 0.05
        )
    assert sq_distances.min(axis=1).sum() <= 1.25 * min(
        reference_kmeans_cost(points, seed) for seed in range(10)
    )


@pytest.mark.parametrize("situations", [1, 3, 6])
def test_up_to_k_distinct_points_each_get_their_own_regime(spark, tmp_path, situations):
    windspeeds = [0.1 * 100**i for i in range(situations)]
    input_dir = write_one_pair_per_city(
        tmp_path, [(1, 4.0, 0.1, wind, 0.0) for wind in windspeeds] * 3
    )
    expected = [(i + 1, 0.1, wind, 0.0, 3, 4.0) for i, wind in enumerate(windspeeds)]
    assert_same_rows(modelling.weather_regimes(spark, input_dir), expected)


def test_forecast_scores_latest_valid_entries(spark, data_dir):
    actual = modelling.forecast_pollution(spark, data_dir)
    latest_entries_sql = f"""
        SELECT {", ".join(actual.columns[:-1])} FROM ({sql.load_statement("format_weather_forecasts")})
        JOIN (SELECT DISTINCT forecast_id, fetched_at FROM raw_forecasts) USING (forecast_id)
        WHERE city_name IS NOT NULL AND valid_utc IS NOT NULL AND isfinite(temperature + windspeed + precipitation)
        QUALIFY row_number() OVER (PARTITION BY city_name, valid_utc
                                   ORDER BY fetched_at DESC, forecast_id DESC, item_index DESC) = 1"""
    assert_same_rows(actual.drop("prediction"), run_sql(data_dir, latest_entries_sql))


def test_forecast_correlates_with_linear_baseline(spark, sample_dir):
    forecast = modelling.forecast_pollution(spark, sample_dir).toArrow().to_pandas()
    fit = fit_least_squares(
        load_complete_pairs(sample_dir, ["value", *ALL_WEATHER_FEATURES]),
        "value",
        ALL_WEATHER_FEATURES,
    )
    assert (
        np.corrcoef(forecast.prediction, predict(fit, forecast, ALL_WEATHER_FEATURES))[
            0, 1
        ]
        >= 0.8
    )


def test_pollution_forecast_rmse_is_close_to_linear_baseline(spark, sample_dir):
    first_fetch_sql = "(SELECT min(fetched_at) FROM forecast_history)"
    training_sql = f"""(
        SELECT * FROM complete_pairs
        WHERE isfinite(precipitation) AND fetched_at < {first_fetch_sql}
          AND weather_id IN (SELECT weather_id FROM raw_weather WHERE fetched_at < {first_fetch_sql}))"""
    evaluation_sql = """(
        SELECT (epoch_us(valid) - epoch_us(fetched_at)) // 86400000000 AS lead_days, *
        FROM (SELECT *, try_strptime(local, '%Y-%m-%dT%H:%M') - to_seconds(coalesce(utc_offset_seconds, 0)) AS valid
              FROM (SELECT city_name, fetched_at, utc_offset_seconds, unnest(hourly.time) AS local,
                           unnest(hourly.temperature) AS temperature, unnest(hourly.windspeed) AS windspeed,
                           unnest(hourly.precipitation) AS precipitation
                    FROM (SELECT DISTINCT ON (forecast_id) * FROM forecast_history))) forecast
        JOIN (SELECT city_name AS city, date_trunc('hour', timestamp_utc) AS hour_utc, avg(value) AS value
              FROM air_once WHERE isfinite(value) GROUP BY ALL) measured
          ON city = city_name AND hour_utc = date_trunc('hour', valid)
        WHERE epoch_us(valid) >= epoch_us(fetched_at) AND isfinite(temperature + windspeed + precipitation))"""
    fit = fit_least_squares(
        view(sample_dir, training_sql).to_pandas(), "value", ALL_WEATHER_FEATURES
    )
    by_lead = dict(
        list(view(sample_dir, evaluation_sql).to_pandas().groupby("lead_days"))
    )
    errors = modelling.pollution_forecast_errors(spark, sample_dir).collect()
    assert_same_rows(
        [row[:3] for row in errors],
        [(lead, len(group), group.value.mean()) for lead, group in by_lead.items()],
    )
    for row in errors:
        group = by_lead[row.lead_days]
        linear_rmse = np.sqrt(
            np.mean((predict(fit, group, ALL_WEATHER_FEATURES) - group.value) ** 2)
        )
        assert row.matches < 1000 or 0.7 < row.rmse / linear_rmse < 1.15

"""NumPy reference implementations used to validate the distributed models."""

import numpy as np
import pandas as pd


def _build_design_matrix(df: pd.DataFrame, feature_cols: list[str]) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[feature_cols]])


def fit_least_squares(
    df: pd.DataFrame,
    label_col: str,
    feature_cols: list[str],
    weights: np.ndarray | None = None,
):
    scale = np.ones(len(df)) if weights is None else np.sqrt(weights)
    return np.linalg.lstsq(
        _build_design_matrix(df, feature_cols) * scale[:, None],
        df[label_col].to_numpy() * scale,
    )[0]


def predict(
    coefficients: np.ndarray, df: pd.DataFrame, feature_cols: list[str]
) -> np.ndarray:
    return _build_design_matrix(df, feature_cols) @ coefficients


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def r_squared(actual, predicted) -> float:
    return float(1 - rmse(actual, predicted) ** 2 / np.var(np.asarray(actual)))


def assert_valid_daily_forest_predictions(
    predictions_df: pd.DataFrame, least_pairs: int
) -> int:
    """Validate each day's predictions and return the number of days with enough rows to evaluate accuracy."""
    feature_cols = ["temperature", "windspeed"]
    num_evaluated_days = 0
    assert np.isfinite(predictions_df.prediction).all()
    for _, day_df in predictions_df.groupby("ds"):
        if not np.isfinite(day_df[["value", *feature_cols]]).all(axis=1).any():
            assert (day_df.prediction == 0).all()
            continue
        assert day_df.groupby(feature_cols).prediction.nunique().max() == 1
        if len(day_df) >= least_pairs:
            linear_baseline = predict(
                fit_least_squares(day_df, "value", feature_cols), day_df, feature_cols
            )
            assert r_squared(day_df.value, day_df.prediction) >= 0.8 * r_squared(
                day_df.value, linear_baseline
            )
            num_evaluated_days += 1
    return num_evaluated_days

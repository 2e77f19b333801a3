"""Test reports on small datasets whose expected results can be calculated by hand."""

from hazecast.plans import checks, dashboards, modelling
from tests.support import NAN, assert_same_rows, day, utc_timestamp, write_tables


def write_air_tables(output_dir, readings: list[tuple]) -> str:
    """Write tables from (city, day, PM2.5, PM10) tuples, duplicating each reading to simulate redelivery."""
    rows = [
        dict(
            air_id=air_id,
            ds=day(day_number),
            city_name=city,
            current=dict(pm2_5=pm2_5, pm10=pm10),
        )
        for air_id, (city, day_number, pm2_5, pm10) in enumerate(readings)
    ]
    for row in rows:
        row["current"]["time"] = f"{row['ds']}T12:00"
    return write_tables(output_dir, raw_air=rows * 2)


def test_aqi_matches_published_scale(spark, tmp_path):
    cases = {
        (-0.4, None): (0, "pm2_5", "good"),
        (9.09, 3.0): (50, "pm2_5", "good"),
        (9.1, None): (51, "pm2_5", "moderate"),
        (35.9, 20.0): (102, "pm2_5", "unhealthy for sensitive groups"),
        (NAN, 300.0): (173, "pm10", "unhealthy"),
        (1e30, 604.0): (500, "pm2_5", "hazardous"),
    }
    input_dir = write_air_tables(
        tmp_path, [(str(levels), 1, *levels) for levels in [*cases, (None, NAN)]]
    )
    actual = dashboards.air_quality_index(spark, input_dir).select(
        "city_name", "aqi", "leading_pollutant", "category"
    )
    assert_same_rows(
        actual, [(str(levels), *rating) for levels, rating in cases.items()]
    )


def test_spike_requires_minimum_history_and_pollution_level(spark, tmp_path):
    series = {
        "Smoke": [10.0, 20.0, 30.0, 60.1],
        "Even": [20.0] * 3 + [60.0],
        "Clean": [1.0] * 3 + [30.0],
    }
    series["New"] = [1.0, 1.0, 500.0]
    rows = [
        (city, day_number, level, None)
        for city, levels in series.items()
        for day_number, level in enumerate(levels, 1)
    ]
    actual = dashboards.pollution_spikes(spark, write_air_tables(tmp_path, rows))
    assert_same_rows(actual.drop("air_id"), [(day(4), "Smoke", 60.1, 20.0)])


def test_stuck_sensor_streak_spans_missing_days_and_ends_on_value_change(
    spark, tmp_path
):
    levels = [
        (1, 7.0),
        (2, 7.0),
        (3, NAN),
        (5, 7.0),
        (6, 7.0),
        (6, 8.0),
        (7, 7.0),
        (8, 7.0),
    ]
    input_dir = write_air_tables(
        tmp_path,
        [
            ("Alder", day_number, level, float(day_number))
            for day_number, level in levels
        ],
    )
    assert_same_rows(
        checks.stuck_sensors(spark, input_dir),
        [("Alder", "pm2_5", day(1), day(5), 3, 7.0)],
    )


def test_weather_forecasts_are_compared_with_observations_by_utc_hour(spark, tmp_path):
    hourly = dict(
        time=["2026-03-01T01:00", "2026-03-01T03:00", "2026-03-01T09:00"],
        temperature=[0.0, 13.0, 5.0],
    )
    forecast = dict(
        forecast_id=1,
        fetched_at=utc_timestamp(1),
        city_name="Alder",
        utc_offset_seconds=7200,
        hourly=hourly,
    )
    observations = {
        "2026-02-28T23:00": 1.0,
        "2026-03-01T01:15": 10.0,
        "2026-03-01T01:45": 12.0,
        "2026-03-01T07:00": 9.0,
    }
    weather = [
        dict(
            weather_id=weather_id,
            city_name="Alder",
            current_weather=dict(time=time, temperature=temperature),
        )
        for weather_id, (time, temperature) in enumerate(observations.items())
    ]
    input_dir = write_tables(
        tmp_path, raw_forecasts=[forecast] * 2, raw_weather=weather + weather[:2]
    )
    expected = [
        ("temperature", 0, 1, 2.0, 2.0, 2.0),
        ("temperature", 6, 1, -4.0, 4.0, 4.0),
    ]
    assert_same_rows(checks.weather_forecast_errors(spark, input_dir), expected)


def test_pollution_forecast_is_evaluated_against_later_readings_by_lead_day(
    spark, tmp_path
):
    def make_air_reading(
        air_id: int, fetched_hour: float, observed_hour: float, value: float
    ) -> dict:
        block = dict(
            pm2_5=value, time=f"{utc_timestamp(2, observed_hour):%Y-%m-%dT%H:%M}"
        )
        return dict(
            air_id=air_id,
            ds=day(2),
            fetched_at=utc_timestamp(2, fetched_hour),
            city_name="Alder",
            current=block,
        )

    # The forest always predicts 10: the reading of 500 was fetched with the forecast, so training excludes it.
    earlier_readings = [make_air_reading(0, -1, -9, 10.0)] * 40 + [
        make_air_reading(1, 0, -1, 500.0)
    ]
    later_readings = [
        make_air_reading(2, 9, 0.5, 4.0),
        make_air_reading(2, 9, 0.5, 4.0),
        make_air_reading(3, 9, 0.75, 10.0),
        make_air_reading(4, 30, 23, 14.0),
    ]
    later_readings += [
        make_air_reading(5, 30, 24, 8.0),
        make_air_reading(6, 30, 25, 1.0),
        make_air_reading(7, 30, 26, NAN),
    ]
    block = dict(temperature=1.0, windspeed=1.0, precipitation=0.0)
    weather = dict(
        weather_id=0,
        ds=day(2),
        fetched_at=utc_timestamp(2, -1),
        city_name="Alder",
        current_weather=block,
    )
    local_times = [
        f"{utc_timestamp(2, hours + 2):%Y-%m-%dT%H:%M}"
        for hours in (-1, 0, 23, 24, 25, 26, 27)
    ]
    hourly = dict(
        time=local_times,
        temperature=[5.0] * 7,
        windspeed=[5.0] * 7,
        precipitation=[0, 0, 0, 0, NAN, 0, 0],
    )
    forecast = dict(
        forecast_id=1,
        fetched_at=utc_timestamp(2),
        city_name="Alder",
        utc_offset_seconds=7200,
        hourly=hourly,
    )
    input_dir = write_tables(
        tmp_path,
        raw_air=earlier_readings + later_readings,
        raw_weather=[weather],
        forecast_history=[forecast] * 2,
    )

    expected = [
        (0, 2, 10.5, 10.0, -0.5, 3.5, 12.5**0.5),
        (1, 1, 8.0, 10.0, 2.0, 2.0, 2.0),
    ]
    assert_same_rows(modelling.pollution_forecast_errors(spark, input_dir), expected)


def test_constant_feature_has_null_lagged_correlation_regardless_of_reading_count(
    spark, tmp_path
):
    air, weather = [], []
    for city in range(9):
        common_fields = dict(ds=day(1), city_name=f"City {city}")
        air.append(dict(common_fields, air_id=city, current=dict(pm2_5=float(city))))
        block = dict(temperature=12.3, windspeed=-2.0 * city)
        weather += [
            dict(common_fields, weather_id=10 * city + i, current_weather=block)
            for i in range(city % 3 + 1)
        ]
    actual = dashboards.lagged_weather_correlation(
        spark, write_tables(tmp_path, raw_air=air, raw_weather=weather)
    )
    expected = [
        ("temperature", 0, 9, None),
        ("windspeed", 0, 9, -1.0),
        ("precipitation", 0, 0, None),
    ]
    assert_same_rows(actual.where("lag_days = 0"), expected)

"""Tests for ties, nulls and boundary conditions in joins and reports, with hand-computed expected results."""

from hazecast.plans import checks, dashboards, joins
from tests.support import INF, NAN, assert_same_rows, day, utc_timestamp, write_tables


def reading(
    city: str | None, day_number: int, hours: float, place: tuple
) -> tuple[dict, str]:
    row = dict(
        ds=day(day_number), city_name=city, latitude=place[0], longitude=place[1]
    )
    return row, f"{utc_timestamp(day_number, hours):%Y-%m-%dT%H:%M:%S}"


def air(
    air_id: int,
    city: str | None,
    day_number: int,
    value: float | None,
    hours: float = 12,
    place=(0.0, 0.0),
) -> dict:
    row, time = reading(city, day_number, hours, place)
    return dict(row, air_id=air_id, current=dict(pm2_5=value, time=time))


def weather(
    weather_id: int,
    city: str | None,
    day_number: int,
    hours: float = 12,
    place=(0.0, 0.0),
    **measures,
) -> dict:
    row, time = reading(city, day_number, hours, place)
    return dict(row, weather_id=weather_id, current_weather=dict(measures, time=time))


def test_nearest_time_join_matches_within_three_hours_and_breaks_ties_by_earlier_time_then_highest_id(
    spark, tmp_path
):
    air_rows = [
        air(1, "Tie", 1, 1.0),
        air(2, "Edge", 1, 1.0, 23),
        air(3, "Far", 1, 1.0),
        air(4, None, 1, 1.0),
    ]
    times = [
        ("Tie", 11),
        ("Tie", 11),
        ("Tie", 13),
        ("Edge", 26),
        ("Far", 15 + 1 / 3600),
        (None, 12),
    ]
    weather_rows = [
        weather(weather_id, city, 1, hours)
        for weather_id, (city, hours) in enumerate(times)
    ]
    joined_df = joins.join_nearest_time(
        spark, write_tables(tmp_path, raw_air=air_rows, raw_weather=weather_rows)
    )
    assert_same_rows(
        joined_df.select("air_id", "weather_id"), [(1, 1), (2, 3), (3, None)]
    )


def test_city_hour_join_uses_half_open_hours_and_latest_weather_even_with_null_measures(
    spark, tmp_path
):
    air_rows = [
        air(1, "Alder", 1, NAN, 12),
        air(2, "Alder", 1, 1.0, 12 - 1 / 3600),
        air(3, "alder", 1, 1.0, 12),
    ]
    weather_rows = [
        weather(9, "Alder", 1, 12, temperature=5.0),
        weather(8, "Alder", 1, 12.9),
        weather(7, "Alder", 1, 13),
    ]
    joined_df = joins.join_city_hour(
        spark, write_tables(tmp_path, raw_air=air_rows * 2, raw_weather=weather_rows)
    )
    assert_same_rows(
        joined_df.select("air_id", "value", "weather_id", "temperature"),
        [(1, NAN, 8, None)],
    )


def test_nearest_place_join_matches_within_50_km_and_breaks_ties_by_highest_id(
    spark, tmp_path
):
    # One degree of great-circle arc is 111,194.93 metres.
    weather_coords = {
        -(2**63): (0.0, 0.1),
        2**63 - 1: (0.1, 0.0),
        3: (0.0, -179.9),
        4: (10.44966, 0.0),
        5: (20.44967, 0.0),
    }
    air_coords = [(0.0, 0.0), (0.0, 179.9), (10.0, 0.0), (20.0, 0.0)]
    data_dir = write_tables(
        tmp_path,
        raw_air=[
            air(air_id, None, 1, None, place=place)
            for air_id, place in enumerate(air_coords)
        ],
        raw_weather=[
            weather(weather_id, None, 1, place=place)
            for weather_id, place in weather_coords.items()
        ],
    )
    expected = [(0, 2**63 - 1, 11_119), (1, 3, 22_239), (2, 4, 50_000), (3, None, None)]
    assert_same_rows(
        joins.join_nearest_place(spark, data_dir).select(
            "air_id", "weather_id", "distance_m"
        ),
        expected,
    )


def test_city_ranking_breaks_six_decimal_ties_by_name_and_has_no_previous_rank_after_gap(
    spark, tmp_path
):
    levels = [
        ("b", 1, 5.0000001),
        ("B", 1, 5.0),
        ("c", 1, INF),
        ("b", 2, 1.0),
        ("B", 4, 1.0),
    ]
    data_dir = write_tables(
        tmp_path, raw_air=[air(air_id, *level) for air_id, level in enumerate(levels)]
    )
    ranked_df = dashboards.top_polluted_cities(spark, data_dir).select(
        "ds", "place", "city_name", "previous_place"
    )
    expected = [
        (day(1), 1, "B", None),
        (day(1), 2, "b", None),
        (day(2), 1, "b", 2),
        (day(4), 1, "B", None),
    ]
    assert_same_rows(ranked_df, expected)


def test_episode_requires_two_days_above_35_and_breaks_peak_ties_by_earliest_day(
    spark, tmp_path
):
    levels = {1: 35.0, 2: 50.0, 3: 35.1, 4: 50.0, 6: 99.0, 7: NAN, 8: 99.0}
    weather_rows = [weather(1, "Alder", 2, windspeed=3.0)] * 2 + [
        weather(2, "Alder", 4, windspeed=5.0)
    ]
    weather_rows += [
        weather(3, "Alder", 3, windspeed=NAN),
        weather(4, "Alder", 5, windspeed=70.0),
    ]
    air_rows = [
        air(day_number, "Alder", day_number, value)
        for day_number, value in levels.items()
    ]
    episodes_df = dashboards.pollution_episodes(
        spark, write_tables(tmp_path, raw_air=air_rows, raw_weather=weather_rows)
    )
    assert_same_rows(episodes_df, [("Alder", day(2), day(4), 3, 50.0, day(2), 4.0)])


def test_wind_buckets_include_lower_bound_and_median_interpolates_for_even_counts(
    spark, tmp_path
):
    wind_rain_pairs = [
        (-0.1, 0.0),
        (4.9, 0.0),
        (5.0, 0.1),
        (40.0, 0.0),
        (120.0, -1.0),
        (7.0, None),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_air=[
            air(air_id, "Alder", 1, value)
            for air_id, value in enumerate([1.0, 2.0, 4.0, 9.0, NAN])
        ],
        raw_weather=[
            weather(0, "Alder", 1, windspeed=wind, precipitation=rain)
            for wind, rain in wind_rain_pairs
        ],
    )
    expected = [
        (0, False, 4, 1, 4.0, 3.0, 9.0),
        (5, True, 4, 1, 4.0, 3.0, 9.0),
        (40, False, 8, 1, 4.0, 3.0, 9.0),
    ]
    assert_same_rows(dashboards.pollution_by_wind_and_rain(spark, data_dir), expected)


def test_rolling_mean_spans_seven_calendar_days_and_weights_daily_means_equally(
    spark, tmp_path
):
    levels = [(1, 10.0), (7, 1.0), (7, 3.0), (8, 6.0), (9, None)]
    data_dir = write_tables(
        tmp_path,
        raw_air=[air(air_id, "Alder", *level) for air_id, level in enumerate(levels)]
        * 2,
    )
    expected = [
        (day(1), 1, 10.0, 1, 10.0, None),
        (day(7), 2, 2.0, 2, 6.0, None),
        (day(8), 1, 6.0, 2, 4.0, 2.0),
    ]
    assert_same_rows(
        dashboards.city_pollution_trend(spark, data_dir).drop("city_name"), expected
    )


def test_gaps_extend_to_period_bounds_and_rows_with_null_measures_count_as_reported(
    spark, tmp_path
):
    sites = [
        dict(site_id=site_id, name=name)
        for site_id, name in enumerate(["Alder", "Alder", "Silent", None])
    ]
    air_rows = [
        air(1, "Unlisted", 1, 1.0),
        air(2, "Alder", 2, None),
        air(3, "alder", 4, 1.0),
    ]
    gaps_df = checks.site_reporting_gaps(
        spark, write_tables(tmp_path, sites=sites, raw_air=air_rows)
    )
    assert_same_rows(
        gaps_df,
        [
            ("Alder", day(1), day(1), 1),
            ("Alder", day(3), day(4), 2),
            ("Silent", day(1), day(4), 4),
        ],
    )


def test_training_gate_passes_with_one_complete_pair_and_never_joins_null_city_names(
    spark, tmp_path
):
    air_rows = [
        air(1, "Alder", 1, 0.0),
        air(2, "Alder", 1, NAN),
        air(3, "Alder", 2, INF),
        air(4, None, 3, 1.0),
    ]
    cities = {1: "Alder", 2: "Alder", 3: None, 4: "Alder"}
    weather_rows = [
        weather(day_number, city, day_number, temperature=0.0, windspeed=0.0)
        for day_number, city in cities.items()
    ]
    result_df = checks.training_gate(
        spark, write_tables(tmp_path, raw_air=air_rows, raw_weather=weather_rows)
    )
    outcomes = [
        (2, 1, 2, 1, "train"),
        (1, 1, 1, 0, "fallback"),
        (1, 1, 0, 0, "empty"),
        (0, 1, 0, 0, "empty"),
    ]
    assert_same_rows(
        result_df,
        [(day(day_number), *outcome) for day_number, outcome in enumerate(outcomes, 1)],
    )


def test_equal_absolute_errors_rank_by_id_and_map_uses_latest_valid_coordinates(
    spark, tmp_path
):
    base_row = dict(
        ds=day(1),
        city_name="Alder",
        temperature=1.0,
        windspeed=1.0,
        prediction=10.0,
        longitude=180.0,
    )
    archive_rows = [
        dict(
            base_row, row_id=1, value=7.0, timestamp_utc=utc_timestamp(1), latitude=90.0
        ),
        dict(
            base_row,
            row_id=2,
            value=13.0,
            timestamp_utc=utc_timestamp(1),
            latitude=90.1,
        ),
        dict(base_row, row_id=3, value=100.0, windspeed=None, latitude=5.0),
    ]
    data_dir = write_tables(tmp_path, scored_archive=archive_rows)
    worst_df = dashboards.worst_predictions(spark, data_dir).select(
        "place", "row_id", "residual"
    )
    assert_same_rows(worst_df, [(1, 1, -3.0), (2, 2, 3.0)])
    expected = ("Alder", 3, 40.0, 100.0, None, 13.0, utc_timestamp(1), 90.0, 180.0)
    assert_same_rows(dashboards.pollution_map_cities(spark, data_dir), [expected])

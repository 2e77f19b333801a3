"""Test physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from hazecast.catalog import DAILY_FEATURES
from hazecast.models.forest import GroupedForests
from hazecast.plans.registry import named_queries
from tests.support import SMALL_TASK_CONF, configured, create_df


@pytest.fixture
def plan(spark, awkward_dir, capsys):
    def explain(name: str) -> str:
        named_queries()[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "request_urls",
        "lake_inventory",
        "raw_file_faults",
        "format_inferred_layout",
        "serving_view",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan, name):
    plan_text = plan(name)
    assert count_shuffles(plan_text) == 0 and not re.search("Python|Pandas", plan_text)


def test_scans_prune_unused_nested_fields(plan):
    assert (
        "ReadSchema: struct<ds:date,city_name:string,current:struct<pm2_5:double>>"
        in plan("training_gate")
    )


def test_feed_path_filter_is_pushed_down(plan):
    assert "StringStartsWith(path,data/raw/environment/air/)" in plan(
        "format_inferred_layout"
    )


@pytest.mark.parametrize(
    "name", ["training_gate", "failed_polls", "join_city_date", "pollution_episodes"]
)
def test_two_table_aggregations_avoid_joins(plan, name):
    assert "Join" not in plan(name)


def test_timestamps_are_parsed_once_per_feed(plan):
    assert plan("join_city_hour").count("RLIKE") == 2


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 20, Partial", plan("worst_predictions"))


def test_join_is_salted_only_with_hot_keys(spark, plan):
    assert "_salt" not in plan("join_air_weather")
    with configured(spark, SMALL_TASK_CONF):
        plan_text = plan("join_air_weather")
    assert "_salt" in plan_text and count_shuffles(plan_text) == 2


def test_grouped_forests_score_in_single_case_expression(spark, capsys):
    schema = (
        "fold int, temperature double, windspeed double, label double, weight bigint"
    )
    points = create_df(spark, schema, [(fold, 1.0, 2.0, 3.0, 1) for fold in range(3)])
    df = spark.range(9).selectExpr(
        "CAST(id AS int) AS fold", "1e0 * id AS temperature", "2e0 AS windspeed"
    )
    GroupedForests.fit(points, "fold", DAILY_FEATURES).score(df).explain("formatted")
    assert capsys.readouterr().out.count("THEN UDF(features") == 3

"""Command-line interface: `python -m hazecast <command>`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from hazecast import schemas, workspace
from hazecast.catalog import FEEDS, PREDICTIONS, Feed
from hazecast.jobs.audit import audit_raw_layer
from hazecast.jobs.combine import combine_days
from hazecast.jobs.daily import STAGES, DailyJob, backfill
from hazecast.jobs.dashboards import refresh_dashboards
from hazecast.jobs.export import export_documents
from hazecast.jobs.forecasting import publish_forecast, train_forecast_model
from hazecast.jobs.formatting import format_feed
from hazecast.jobs.ingest import import_files, ingest_feed, record_poll
from hazecast.jobs.readings import build_readings
from hazecast.jobs.upkeep import merge_readings
from hazecast.models.prediction import ALGORITHMS
from hazecast.plans.registry import named_queries
from hazecast.session import build_session
from hazecast.sources.lake import Lake
from hazecast.sources.search import (
    DEFAULT_INDEX,
    BulkFiles,
    SearchCluster,
    SearchTarget,
)
from hazecast.sources.sites import read_site_catalog
from hazecast.sources.tables import Tables, TableStreams
from hazecast.sources.web import Poller
from hazecast.streaming import alerts, landing, monitoring, pairing, readings, scoring
from hazecast.streaming.sinks import LakeSink, await_queries

Options = argparse.Namespace

# Free public APIs whose responses match the schemas of the two feeds.
PUBLIC_AIR_ENDPOINT = "https://air-quality-api.open-meteo.com/v1/air-quality"
PUBLIC_WEATHER_ENDPOINT = "https://api.open-meteo.com/v1/forecast"

# Each streaming job takes a sink, the input tables as streams, and the same tables as static DataFrames.
STREAMS = {
    "land": lambda sink, live, static: landing.land_responses(
        sink, live.read("feed_responses"), static.read("sites")
    ),
    "health": lambda sink, live, static: monitoring.track_service_health(
        sink, live.read("feed_responses")
    ),
    "format": lambda sink, live, static: landing.format_air_files(
        sink, live.read("raw_files")
    ),
    "dedup": lambda sink, live, static: readings.deduplicate(sink, live.air()),
    "latest": lambda sink, live, static: readings.track_latest_readings(
        sink, live.air()
    ),
    "rolling": lambda sink, live, static: readings.track_rolling_levels(
        sink, live.air()
    ),
    "alerts": lambda sink, live, static: alerts.track_alerts(sink, live.air()),
    "pair": lambda sink, live, static: pairing.pair_readings(sink, *live.feeds()),
    "score": lambda sink, live, static: scoring.score_weather(sink, live.weather()),
}


def parse_days(text: str) -> list[date]:
    """Parse comma-separated dates and inclusive ranges, such as `2026-04-12,2026-04-14..today`."""
    days = set()
    for part in text.replace("today", str(datetime.now(timezone.utc).date())).split(
        ","
    ):
        start, _, end = part.partition("..")
        start, end = date.fromisoformat(start), date.fromisoformat(end or start)
        if end < start:
            raise ValueError(f"{part} ends before it starts.")
        days.update(
            start + timedelta(days=offset) for offset in range((end - start).days + 1)
        )
    return sorted(days)


def _create_lake(spark: SparkSession, options: Options) -> Lake:
    return Lake(spark, options.lake.rstrip("/"), dict(options.folder))


def _get_selected_feeds(options: Options) -> list[Feed]:
    return [
        feed for feed in FEEDS if getattr(options, "feed", None) in (None, feed.name)
    ]


def _create_response_source(
    lake: Lake, sites: DataFrame, options: Options
) -> Callable[[Sequence[date]], DataFrame]:
    if options.responses:
        return lambda days: lake.spark.read.schema(schemas.FEED_RESPONSES).parquet(
            options.responses
        )
    feeds = [
        replace(feed, endpoint=getattr(options, f"{feed.name}_endpoint"))
        for feed in _get_selected_feeds(options)
    ]
    return lambda days: record_poll(lake, sites, days, Poller(feeds))


def _create_search_target(spark: SparkSession, options: Options) -> SearchTarget:
    if options.target.startswith(("http://", "https://")):
        state_path = f"{_create_lake(spark, options).root}/data/state/search"
        return SearchCluster(
            spark, options.target.rstrip("/"), state_path, options.index
        )
    return BulkFiles(spark, options.target, options.index)


def _run_daily(spark: SparkSession, options: Options) -> None:
    """Ingest, format, combine and export the given days."""
    lake = _create_lake(spark, options)
    sites = read_site_catalog(spark, options.sites)
    fetch_responses = _create_response_source(lake, sites, options)
    job = DailyJob(
        lake,
        _create_search_target(spark, options),
        sites,
        fetch_responses,
        ALGORITHMS[options.model],
    )
    replace(job, run_id=options.run_id or job.run_id).run(options.days, options.until)


def _ingest(spark: SparkSession, options: Options) -> None:
    """Ingest API responses into the raw layer."""
    lake = _create_lake(spark, options)
    sites = read_site_catalog(spark, options.sites)
    responses = _create_response_source(lake, sites, options)(options.days)
    for feed in _get_selected_feeds(options):
        ingest_feed(lake, feed, sites, responses, options.days)


def _run_import(spark: SparkSession, options: Options) -> None:
    """Import the JSON array files listed in the `raw_files` table into the raw layer."""
    for feed in _get_selected_feeds(options):
        import_files(
            _create_lake(spark, options),
            feed,
            Tables(spark, options.tables).read("raw_files"),
        )


def _run_audit(spark: SparkSession, options: Options) -> None:
    """Report the raw layer's file inventory, plus data quality faults and schema drift for the given days."""
    audit_raw_layer(_create_lake(spark, options), options.days)


def _run_readings(spark: SparkSession, options: Options) -> None:
    """Build the readings tables used by the named queries from the raw layer."""
    build_readings(_create_lake(spark, options), options.days)


def _run_format(spark: SparkSession, options: Options) -> None:
    """Build the formatted layer from the raw layer."""
    for feed in _get_selected_feeds(options):
        format_feed(_create_lake(spark, options), feed, options.days)


def _run_combine(spark: SparkSession, options: Options) -> None:
    """Build the combined layer from the formatted layer."""
    combine_days(_create_lake(spark, options), options.days, ALGORITHMS[options.model])


def _run_export(spark: SparkSession, options: Options) -> None:
    """Export the combined layer as search documents."""
    predictions = _create_lake(spark, options).table(PREDICTIONS).read(options.days)
    export_documents(predictions, _create_search_target(spark, options), options.days)


def _run_backfill(spark: SparkSession, options: Options) -> None:
    """Rebuild the formatted and combined layers for every day in the raw layer."""
    backfill(_create_lake(spark, options), algorithm=ALGORITHMS[options.model])


def _run_dashboards(spark: SparkSession, options: Options) -> None:
    """Refresh the dashboard tables from the combined layer for the given days."""
    refresh_dashboards(_create_lake(spark, options), options.days)


def _run_merge(spark: SparkSession, options: Options) -> None:
    """Merge the air readings fetched on the given days into the history table by reading date."""
    merge_readings(
        _create_lake(spark, options), Tables(spark, options.tables).air(), options.days
    )


def _run_train(spark: SparkSession, options: Options) -> None:
    """Train and save the models used by `forecast` and `stream score`."""
    for train in (train_forecast_model, scoring.train_live_model):
        train(_create_lake(spark, options), *Tables(spark, options.tables).feeds())


def _run_forecast(spark: SparkSession, options: Options) -> None:
    """Forecast PM2.5 from the weather forecasts fetched on the given days."""
    for day in options.days:
        publish_forecast(
            _create_lake(spark, options),
            Tables(spark, options.tables).read("raw_forecasts"),
            day,
        )


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    sink = LakeSink(_create_lake(spark, options), options.interval)
    await_queries(
        STREAMS[options.stream](
            sink, TableStreams(spark, options.tables), Tables(spark, options.tables)
        )
    )


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a named query and write or display its result."""
    result = named_queries()[options.query](spark, options.tables)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show()


_ARGUMENTS = {
    "--lake": dict(required=True, help="root folder or URI of the lake"),
    "--folder": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("USUAL", "OWN"),
        help="a dataset's own folder",
    ),
    "--days": dict(
        type=parse_days,
        default="today",
        help="run dates and ranges (a,b..c); default: today in UTC",
    ),
    "--sites": dict(
        help="site catalog as Parquet, CSV or JSON Lines; default: thirty major cities"
    ),
    "--responses": dict(
        help="Parquet table of recorded answers, used instead of polling"
    ),
    "--air-endpoint": dict(
        default=PUBLIC_AIR_ENDPOINT,
        help="the air-quality service; default: %(default)s",
    ),
    "--weather-endpoint": dict(
        default=PUBLIC_WEATHER_ENDPOINT,
        help="the weather service; default: %(default)s",
    ),
    "--feed": dict(choices=[feed.name for feed in FEEDS], help="default: both"),
    "--model": dict(choices=ALGORITHMS, default="forest"),
    "--target": dict(
        required=True,
        help="folder for bulk-load files, or a search cluster's http(s) address",
    ),
    "--index": dict(default=DEFAULT_INDEX),
    "--run-id": dict(help="reuse an id to resume that run"),
    "--until": dict(choices=STAGES, default=STAGES[-1], help="last stage to run"),
    "--tables": dict(required=True, help="folder of input tables"),
    "--interval": dict(
        help="keep running, with a batch every interval such as '1 minute'"
    ),
    "--out": dict(help="new folder for the result as Parquet"),
    "stream": dict(choices=STREAMS),
    "query": dict(
        choices=sorted(named_queries()), metavar="NAME", help="one of the queries below"
    ),
}
_LAKE_FLAGS = "--lake --folder"
_POLLING_FLAGS = "--sites --responses --air-endpoint --weather-endpoint"
_COMMANDS = {
    "daily": (
        _run_daily,
        f"{_LAKE_FLAGS} --days {_POLLING_FLAGS} --model --target --index --run-id --until",
    ),
    "ingest": (_ingest, f"{_LAKE_FLAGS} --days {_POLLING_FLAGS} --feed"),
    "import": (_run_import, f"{_LAKE_FLAGS} --tables --feed"),
    "audit": (_run_audit, f"{_LAKE_FLAGS} --days"),
    "readings": (_run_readings, f"{_LAKE_FLAGS} --days"),
    "format": (_run_format, f"{_LAKE_FLAGS} --days --feed"),
    "combine": (_run_combine, f"{_LAKE_FLAGS} --days --model"),
    "export": (_run_export, f"{_LAKE_FLAGS} --days --target --index"),
    "dashboards": (_run_dashboards, f"{_LAKE_FLAGS} --days"),
    "backfill": (_run_backfill, f"{_LAKE_FLAGS} --model"),
    "merge": (_run_merge, f"{_LAKE_FLAGS} --days --tables"),
    "train": (_run_train, f"{_LAKE_FLAGS} --tables"),
    "forecast": (_run_forecast, f"{_LAKE_FLAGS} --days --tables"),
    "stream": (_run_stream, f"stream {_LAKE_FLAGS} --tables --interval"),
    "query": (_run_query, "query --tables --out"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazecast", description="Air-quality and weather analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, argument_names) in _COMMANDS.items():
        command_parser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command_parser.set_defaults(action=action)
        for argument in argument_names.split():
            command_parser.add_argument(argument, **_ARGUMENTS[argument])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}"
        for name, query in sorted(named_queries().items())
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hazecast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    options.action(spark, options)
    workspace.cleanup_workspace(spark)

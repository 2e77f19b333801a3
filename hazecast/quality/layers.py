"""Row count reconciliation across lake layers, to verify that no stage dropped or duplicated rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import AIR, PREDICTIONS, WEATHER, Dataset
from hazecast.sources.lake import Lake
from hazecast.sources.search import BulkFiles


def count_layer_rows(lake: Lake, export: BulkFiles, days: Sequence[date]) -> DataFrame:
    """Count the rows in each layer and the exported documents for each date in `days`."""

    def read_row_dates(dataset: Dataset) -> DataFrame:
        return lake.table(dataset).read(days).select("ds")

    layers = {
        "raw_air_rows": read_row_dates(AIR.raw),
        "raw_weather_rows": read_row_dates(WEATHER.raw),
        "formatted_rows": read_row_dates(AIR.formatted).union(
            read_row_dates(WEATHER.formatted)
        ),
        "combined_rows": read_row_dates(PREDICTIONS),
        "documents": export.read(days).select("ds"),
    }
    date_spine = F.explode(F.lit(list(days)).cast("array<date>"))
    df = lake.spark.range(1).select(date_spine.alias("ds"), F.lit("").alias("layer"))
    for name, layer in layers.items():
        df = df.union(layer.withColumn("layer", F.lit(name)))
    return df.groupBy("ds").agg(
        *(F.count_if(F.col("layer") == name).alias(name) for name in layers)
    )

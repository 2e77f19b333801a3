"""Expressions for request URLs and lake paths."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.catalog import Feed
from hazecast.functions.columns import ColumnOrName, as_column
from hazecast.functions.numbers import format_plain_decimal
from hazecast.functions.times import DATE_PATTERN

# Raw file naming convention: data/<layer>/<group>/<entity>/[ds=]<date>/<name>.<extension>.
_LAKE_FILE_STEM = rf"\Adata/([^/]+)/([^/]+)/([^/]+)/(?:ds=)?({DATE_PATTERN})/[^/]+"


def request_url(feed: Feed, lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Build the request URL for a feed's current readings at the given coordinates."""
    return F.concat(
        F.lit(f"{feed.endpoint}?latitude="),
        format_plain_decimal(lat),
        F.lit("&longitude="),
        format_plain_decimal(lon),
        F.lit(f"&{feed.parameters}"),
    )


def lake_path(
    layer: ColumnOrName, group: ColumnOrName, entity: ColumnOrName, ds: ColumnOrName
) -> Column:
    """Return the partition path `data/<layer>/<group>/<entity>/<yyyy-MM-dd>/`, or null if any part is null."""
    segments = [
        F.concat(as_column(part).cast("string"), F.lit("/"))
        for part in (layer, group, entity, ds)
    ]
    return F.concat(F.lit("data/"), *segments)


def lake_path_parts(
    path: ColumnOrName, extensions: Sequence[str] = ("json",)
) -> dict[str, Column]:
    """Parse a path into `layer`, `data_group`, `entity` and `ds`. All are null if it violates the naming convention."""
    pattern = rf"{_LAKE_FILE_STEM}\.(?:{'|'.join(extensions)})\z"
    layer, group, entity, day = (
        F.regexp_extract(path, pattern, index) for index in (1, 2, 3, 4)
    )
    ds = day.try_cast("date")
    parts = {"layer": layer, "data_group": group, "entity": entity}
    return {
        **{name: F.when(ds.isNotNull(), part) for name, part in parts.items()},
        "ds": ds,
    }

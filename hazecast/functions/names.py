"""City name normalisation for string matching."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions.columns import ColumnOrName


def _normalize_names(names: pd.Series) -> pd.Series:
    return names.str.strip(" ").str.normalize("NFC").str.lower()


def normalize_name(column: ColumnOrName) -> Column:
    """Trim spaces from a name, normalise it to Unicode NFC and lowercase it independently of locale.

    Uses a pandas UDF because Spark has no Unicode normalisation. Apply it after grouping by name.
    """
    return F.pandas_udf(_normalize_names, "string")(column)

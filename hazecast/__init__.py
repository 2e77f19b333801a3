"""Air-quality and weather analytics on Apache Spark.

The package polls two feeds, stores them in a date-partitioned data lake, predicts particulate pollution
from the weather and publishes search documents and dashboard tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

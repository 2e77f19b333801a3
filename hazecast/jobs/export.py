"""Export predictions to the search index."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from hazecast.operators.serving import to_documents
from hazecast.sources.search import SearchTarget

log = logging.getLogger(__name__)


def export_documents(
    predictions: DataFrame, target: SearchTarget, days: Sequence[date]
) -> int:
    """Export one geotagged document per prediction for `days` and return the document count."""
    target.ensure_mapping()
    document_count = target.load(to_documents(predictions), days)
    log.info("Exported %d documents.", document_count)
    return document_count

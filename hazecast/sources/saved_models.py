"""Versioned model storage. Each training run adds a version, which becomes current only once fully written."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from hazecast import files
from hazecast.sources.lake import Lake


def _model_folder(lake: Lake, model_name: str) -> str:
    return f"{lake.root}/models/{model_name}"


@contextmanager
def new_version(lake: Lake, model_name: str) -> Iterator[str]:
    """Yield the path for a new model version and commit it on success. On failure, the previous one stays current."""
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    yield f"{_model_folder(lake, model_name)}/{version}"
    files.write_text(
        lake.spark, f"{_model_folder(lake, model_name)}/_complete/{version}", ""
    )


def current_version(lake: Lake, model_name: str) -> str | None:
    """Return the path of the latest committed model version, or None if there is none."""
    versions = files.list_names(
        lake.spark, f"{_model_folder(lake, model_name)}/_complete"
    )
    return f"{_model_folder(lake, model_name)}/{max(versions)}" if versions else None

"""Persistence for training artifacts: model parameters and evaluation metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import SparkSession

from tallyhouse.locations import Location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SavedModel:
    """Base class for models saved as JSON. Fields must be JSON-serializable."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``model.json`` for later jobs to load; fails if the file already exists."""
        Location(spark, f"{folder}/model.json").write_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(**json.loads(Location(spark, f"{folder}/model.json").read_text()))


def report_metrics(
    spark: SparkSession, folder: str, metrics: Mapping[str, float | None]
) -> None:
    """Log the figures and write them to ``quality.json``."""
    log.info("quality of the model in %s: %s", folder, metrics)
    Location(spark, f"{folder}/quality.json").write_text(json.dumps(metrics))

"""Persistence for fitted models. Each has only a few parameters and is saved as one JSON line on shared storage."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a model dataclass in the new folder ``path``. An existing model is never overwritten."""
    spark.range(1, numPartitions=1).select(lit(json.dumps(asdict(model)))).write.text(
        path
    )


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by ``save_model``."""
    return model_class(**json.loads(spark.read.text(path).first().value))

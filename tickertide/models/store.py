"""Versioned model storage. Each training run adds an immutable version under ``models/NAME`` in the warehouse."""

import json
import logging
from typing import NamedTuple

from pyspark.ml import PipelineModel

from tickertide.plans.warehouse import Warehouse

_REPORT_FILENAME = "report.json"

logger = logging.getLogger(__name__)


class SavedModel(NamedTuple):
    """A fitted Spark ML model with its version and holdout metrics."""

    model: PipelineModel
    version: int
    report: dict


def _list_versions(warehouse: Warehouse, name: str) -> list[int]:
    return sorted(
        int(entry)
        for entry in warehouse.folder.child(f"models/{name}").names()
        if entry.isdecimal()
    )


def save_model(
    warehouse: Warehouse, name: str, model: PipelineModel, report: dict
) -> SavedModel:
    """Save a new model version. The report is written last and serves as the completion marker."""
    version = max(_list_versions(warehouse, name), default=0) + 1
    folder = warehouse.folder.child(f"models/{name}/{version}")
    model.save(folder.child("model").path)
    folder.write_note(_REPORT_FILENAME, json.dumps(report, indent=2))
    logger.info("Saved version %d of %s: %s", version, name, report)
    return SavedModel(model, version, report)


def load_model(warehouse: Warehouse, name: str) -> SavedModel | None:
    """Load the latest complete model version, or return ``None`` if there is none."""
    for version in reversed(_list_versions(warehouse, name)):
        folder = warehouse.folder.child(f"models/{name}/{version}")
        report = folder.read_note(_REPORT_FILENAME)
        if report:
            return SavedModel(
                PipelineModel.load(folder.child("model").path),
                version,
                json.loads(report),
            )
    return None

"""Holdout splitting and model evaluation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.operators.replies import SENTIMENTS
from tickertide.operators.timeline import number_days

HOLDOUT_DIVISOR = 5


def hold_out_last_days(df: DataFrame, date_col: str) -> DataFrame:
    """Number the distinct dates in ``date_col`` and flag the last fifth, rounded up, as ``held_out``."""
    training_days = F.col("day_count") - F.ceil(F.col("day_count") / HOLDOUT_DIVISOR)
    return number_days(df, date_col).withColumn(
        "held_out", F.col("day_number") > training_days
    )


def classification_report(predictions: DataFrame, label_col: str) -> dict:
    """Return overall and per-class accuracy and confusion counts for ``predicted`` against ``label_col``."""
    confusion = {
        (actual, predicted): count
        for actual, predicted, count in predictions.groupBy(label_col, "predicted")
        .count()
        .collect()
    }

    def compute_metrics(classes: tuple[str, ...]) -> dict:
        total = sum(
            count for (actual, _), count in confusion.items() if actual in classes
        )
        correct = sum(confusion.get((name, name), 0) for name in classes)
        return {
            "rows": total,
            "errors": total - correct,
            "accuracy": correct / total if total else None,
        }

    def count_predictions(actual: str) -> dict:
        return {
            "predicted": {name: confusion.get((actual, name), 0) for name in SENTIMENTS}
        }

    return compute_metrics(SENTIMENTS) | {
        "classes": {
            name: compute_metrics((name,)) | count_predictions(name)
            for name in SENTIMENTS
        }
    }

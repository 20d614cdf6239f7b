"""Forecast which ranked stocks will be in the top ten on the next ranking day, so crawls can be planned ahead."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.models.evaluation import hold_out_last_days
from tickertide.models.store import save_model
from tickertide.plans.warehouse import Warehouse
from tickertide.research.attention import compute_daily_attention
from tickertide.session import materialize

FORECAST_MODEL = "hot_list_forecast"
FEATURES = [
    "best",
    "mean",
    "last",
    "presence",
    "top_ten_share",
    "recent_mean",
    "recent_hot_days",
    "past_hot_share",
]

_RECENT_DAYS = 5
# The loss is strictly convex, so the optimiser always converges well before this limit.
_MAX_ITERATIONS = 100_000


def _rank_score(rank_col: str) -> Column:
    """Score a rank by its inverse square root: 1 for the top rank, decaying towards 0. A null rank scores 0."""
    return F.when(F.col(rank_col).isNull(), 0.0).otherwise(
        F.pow(F.greatest(rank_col, F.lit(1)), -0.5)
    )


def build_forecast_examples(snapshots: DataFrame) -> DataFrame:
    """Build point-in-time ``FEATURES`` and the ``hot_next`` label for each ranking day and ranked stock."""
    history_window = Window.partitionBy("code").orderBy("day_number")
    recent_window = history_window.rangeBetween(1 - _RECENT_DAYS, 0)
    is_hot = F.col("top_ten") > 0
    is_hot_next = F.count_if(is_hot).over(history_window.rangeBetween(1, 1)) > 0
    return (
        compute_daily_attention(snapshots)
        .join(hold_out_last_days(snapshots, "day"), "day")
        .select(
            "day",
            "code",
            "held_out",
            F.when(F.col("day_number") < F.col("day_count"), is_hot_next).alias(
                "hot_next"
            ),
            _rank_score("best_rank").alias("best"),
            _rank_score("mean_rank").alias("mean"),
            _rank_score("last_rank").alias("last"),
            "presence",
            (F.col("top_ten") / F.col("snapshots")).alias("top_ten_share"),
            (F.sum(_rank_score("mean_rank")).over(recent_window) / _RECENT_DAYS).alias(
                "recent_mean"
            ),
            F.count_if(is_hot).over(recent_window).alias("recent_hot_days"),
            (F.count_if(is_hot).over(history_window) / F.col("day_number")).alias(
                "past_hot_share"
            ),
        )
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Return the model's predicted probability as a native column expression.

    ``model.transform`` serialises the training summary, which references the session, to the executors. This fails
    in Spark 4.1 once the session has been used with an ``Observation``.
    """
    margin = sum(
        float(weight) * F.col(name)
        for name, weight in zip(FEATURES, model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-(margin + model.intercept)))


def _evaluate_holdout(predictions: DataFrame) -> dict:
    holdout = predictions.filter(F.col("held_out") & F.col("label").isNotNull())
    num_rows, num_classes = holdout.agg(F.count("*"), F.count_distinct("label")).first()

    def area_under_roc(score_col: str) -> float | None:
        return (
            BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(holdout)
            if num_classes == 2
            else None
        )

    return {
        "rows": num_rows,
        "auc": area_under_roc("probability"),
        "best_rank_auc": area_under_roc("best"),
    }


def forecast_hot_list(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training days, save it, and return each ranked stock's ``probability``.

    The saved report compares the holdout ROC AUC with a baseline that uses only the day's best rank.
    """
    examples = materialize(
        build_forecast_examples(snapshots).withColumn(
            "label", F.col("hot_next").cast("double")
        )
    )
    training = examples.filter(~F.col("held_out") & F.col("label").isNotNull()).select(
        *FEATURES, "label"
    )
    # Add one all-zero example per class so the fit is defined even when the history is too short to contain both.
    placeholders = warehouse.spark.range(2, numPartitions=1).select(
        *(F.lit(0.0) for _ in FEATURES), "id"
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = LogisticRegression(regParam=0.01, maxIter=_MAX_ITERATIONS, tol=1e-4)
    model = Pipeline(stages=[assembler, regression]).fit(training.union(placeholders))

    predictions = examples.withColumn(
        "probability", _predict_probability(model.stages[-1])
    )
    save_model(warehouse, FORECAST_MODEL, model, _evaluate_holdout(predictions))
    return predictions.select("day", "code", "held_out", "hot_next", "probability")

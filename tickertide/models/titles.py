"""Forum title sentiment classification without an LLM: naive Bayes on character bigrams and trigrams.

Trigrams capture negations such as 不会涨. Training is a single counting pass, so it scales like an aggregation
and produces the same model regardless of partitioning.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.models.evaluation import (
    HOLDOUT_DIVISOR,
    classification_report,
    hold_out_last_days,
)
from tickertide.models.store import SavedModel, load_model, save_model
from tickertide.operators.briefing import assign_next_report_day
from tickertide.operators.replies import SENTIMENTS
from tickertide.plans.warehouse import Warehouse
from tickertide.session import materialize

TITLE_MODEL = "title_sentiment"
VERDICT_MODEL = "verdict_distillation"

_NUM_FEATURES = 1 << 17

# Saved with the model as a pipeline stage, so any Spark job can apply the model to a ``title`` column.
_CHAR_NGRAMS_SQL = """
SELECT *, concat(regexp_extract_all(plain, '(?s)(?=(..)).'), regexp_extract_all(plain, '(?s)(?=(...)).')) AS runs
FROM (SELECT *, regexp_replace(title, '[0-9]+', '0') AS plain FROM __THIS__)
"""


def fit_title_classifier(examples: DataFrame) -> PipelineModel:
    """Fit a classifier on ``title`` and ``sentiment``. One empty title per class ensures all three are present."""
    classes = F.lit(list(SENTIMENTS))
    placeholders = examples.sparkSession.range(1, numPartitions=1).select(
        F.lit(""), F.explode(classes)
    )
    label = (
        (F.array_position(classes, F.col("sentiment")) - 1)
        .cast("double")
        .alias("label")
    )
    stages = [
        SQLTransformer(statement=_CHAR_NGRAMS_SQL),
        HashingTF(
            inputCol="runs",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(predictionCol=""),
    ]
    return Pipeline(stages=stages).fit(
        examples.select("title", "sentiment").union(placeholders).select("title", label)
    )


def _argmax_class(scores: Column) -> Column:
    return F.element_at(
        F.lit(list(SENTIMENTS)),
        F.array_position(scores, F.array_max(scores)).cast("int"),
    )


def classify_titles(model: PipelineModel, titles: DataFrame) -> DataFrame:
    """Add each title's ``predicted`` class and its probability as ``confidence``."""
    predictions = model.transform(titles).withColumn(
        "odds", vector_to_array("probability")
    )
    probs = F.col("odds")
    return predictions.select(
        *titles.columns,
        _argmax_class(probs).alias("predicted"),
        F.array_max(probs).alias("confidence")
    )


def prepare_labelled_titles(labeled_titles: DataFrame) -> DataFrame:
    """Keep manually annotated titles with a valid label and flag every fifth ID as ``held_out``."""
    valid_titles = labeled_titles.filter(
        F.col("title").isNotNull() & F.col("sentiment").isin(*SENTIMENTS)
    )
    return valid_titles.withColumn("held_out", F.col("label_id") % HOLDOUT_DIVISOR == 0)


def train_title_model(warehouse: Warehouse, labeled_titles: DataFrame) -> SavedModel:
    """Train on manually annotated titles and save the model with its holdout accuracy and per-class errors."""
    examples = prepare_labelled_titles(labeled_titles)
    model = fit_title_classifier(examples.filter(~F.col("held_out")))
    report = classification_report(
        classify_titles(model, examples.filter("held_out")), "sentiment"
    )
    return save_model(warehouse, TITLE_MODEL, model, report)


def score_forum_sentiment(
    warehouse: Warehouse, comments: DataFrame, labeled_titles: DataFrame
) -> None:
    """Classify complete days of comments into ``title_classes`` and overwrite those days in ``forum_moods``.

    Uses the saved title model, training one if none exists. Each title is classified once per model version.
    """
    saved = load_model(warehouse, TITLE_MODEL) or train_title_model(
        warehouse, labeled_titles
    )
    classes_table = warehouse["title_classes"]
    existing = classes_table.read_partitions([saved.version])
    new_titles = (
        comments.select("title").distinct().join(existing, "title", "left_anti")
    )
    predictions = classify_titles(saved.model, new_titles).withColumn(
        "model_version", F.lit(saved.version)
    )
    classes_table.append(predictions, rebalance=False)

    counts = [F.count_if(F.col("predicted") == name).alias(name) for name in SENTIMENTS]
    daily_sentiment = (
        comments.select("day", "code", "title")
        .distinct()
        .join(classes_table.read_partitions([saved.version]), "title")
        .groupBy("day", "code")
        .agg(F.count("*").alias("titles"), *counts)
        .withColumn("mood", (F.col("bullish") - F.col("bearish")) / F.col("titles"))
    )
    warehouse["forum_moods"].replace(daily_sentiment)


def distil_verdicts(
    warehouse: Warehouse, comments: DataFrame, sentiment: DataFrame
) -> DataFrame:
    """Train a classifier on the LLM's verdicts, save it, and return its ``predicted`` verdict per stock and day.

    Each title's label is the verdict its stock received the next morning. Predictions sum the per-title log scores
    for the day, which avoids concatenating a high-volume forum into a single document.
    """
    keys = ["report_day", "code"]
    posts = assign_next_report_day(comments).select(*keys, "title")
    stock_days = posts.select(keys).distinct()
    labels = stock_days.join(
        hold_out_last_days(stock_days, "report_day"), "report_day"
    ).join(sentiment, keys, "left")
    titles = materialize(
        posts.distinct().join(
            materialize(labels.select(*keys, "held_out", "sentiment")), keys
        )
    )
    has_label = F.col("sentiment").isNotNull()
    model = fit_title_classifier(titles.filter(has_label & ~F.col("held_out")))

    class_scores = F.array(
        *(F.sum(F.col("log_odds")[index]) for index in range(len(SENTIMENTS)))
    )
    predictions = materialize(
        model.transform(titles)
        .withColumn("log_odds", vector_to_array("rawPrediction"))
        .groupBy(*keys, "held_out", "sentiment")
        .agg(_argmax_class(class_scores).alias("predicted"))
    )
    report = classification_report(
        predictions.filter(has_label & F.col("held_out")), "sentiment"
    )
    save_model(warehouse, VERDICT_MODEL, model, report)
    return predictions.withColumnRenamed("sentiment", "verdict")

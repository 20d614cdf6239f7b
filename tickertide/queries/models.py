"""Queries that train a model on the input tables and apply it."""

from pyspark.sql import DataFrame, SparkSession

from tickertide.models import forecast, regimes, suggestions, titles, topics
from tickertide.operators.keywords import match_keywords
from tickertide.plans.warehouse import Warehouse
from tickertide.queries import common
from tickertide.sources.inputs import read_captures


def title_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier on manually labeled titles and return its prediction for each one."""
    labeled_titles = read_captures(spark, data_dir, "labeled_titles")
    saved_model = titles.train_title_model(Warehouse.temporary(spark), labeled_titles)
    predictions = titles.classify_titles(
        saved_model.model, titles.prepare_labelled_titles(labeled_titles)
    )
    return predictions.select(
        "label_id", "held_out", "sentiment", "predicted", "confidence"
    )


def forum_mood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every forum title with the title model and store a daily sentiment score per stock."""
    warehouse = Warehouse.temporary(spark)
    titles.score_forum_sentiment(
        warehouse,
        common.comments(spark, data_dir),
        read_captures(spark, data_dir, "labeled_titles"),
    )
    return warehouse["forum_moods"].read()


def verdict_distillation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on forum titles using the LLM's verdicts as labels, then score all crawled stocks."""
    comments = common.comments(spark, data_dir)
    sentiment = common.daily_sentiment(spark, data_dir)
    return titles.distil_verdicts(Warehouse.temporary(spark), comments, sentiment)


def hot_list_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ranked stock's probability of being in the top ten on the next ranking day."""
    return forecast.forecast_hot_list(
        Warehouse.temporary(spark), common.snapshots(spark, data_dir)
    )


def news_focus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five focus events per day using a topic model fitted on the full news feed."""
    return topics.detect_focus_events(common.stories(spark, data_dir))


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest semantically similar terms for each watch list keyword, excluding terms already on the list."""
    return suggestions.suggest_keywords(
        common.stories(spark, data_dir), common.keyword_files(spark, data_dir)
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each trading day's market regime from news, attention, sentiment and returns."""
    signals = regimes.compute_daily_signals(
        match_keywords(
            common.stories(spark, data_dir), common.keyword_files(spark, data_dir)
        ),
        common.snapshots(spark, data_dir),
        common.daily_sentiment(spark, data_dir),
        common.daily_returns(spark, data_dir),
    )
    return regimes.fit_regimes(signals)

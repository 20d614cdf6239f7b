"""Daily cross-sectional regressions of returns on sentiment, controlling for attention and news coverage."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import and_, mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.operators.briefing import assign_next_report_day

FACTORS = ("sentiment", "attention", "news")
MIN_OBSERVATIONS = 5
# Factors are treated as collinear when the determinant of their correlation matrix is below this threshold.
MIN_DETERMINANT = 1e-6


def compute_factor_exposures(
    sentiment: DataFrame, attention: DataFrame, mentions: DataFrame, returns: DataFrame
) -> DataFrame:
    """Join each traded stock's sentiment score to its same-day return and prior-day attention and news coverage."""
    key_cols = ["report_day", "code"]
    coverage = (
        assign_next_report_day(mentions)
        .groupBy(key_cols)
        .agg(F.log1p(F.count("*")).alias("news"))
    )
    return (
        sentiment.select(*key_cols, F.col("score").cast("double").alias("sentiment"))
        .join(
            returns.select(
                F.col("trade_day").alias("report_day"), "code", "day_return"
            ),
            key_cols,
        )
        .join(
            assign_next_report_day(attention).select(
                *key_cols, F.col("presence").alias("attention")
            ),
            key_cols,
            "left",
        )
        .join(coverage, key_cols, "left")
        .fillna(0.0, ["attention", "news"])
    )


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def estimate_factor_premiums(exposures: DataFrame) -> DataFrame:
    """Estimate the least-squares ``premium`` per report day and factor, with its expanding mean and standard error.

    Follows Fama and MacBeth (1973). Each day's covariances are computed in one aggregation, and the regression is
    solved by Cramer's rule. Days with too few stocks, a constant factor or nearly collinear factors are excluded.
    """
    column_pairs = combinations_with_replacement(sorted([*FACTORS, "day_return"]), 2)
    daily_covariances = exposures.groupBy("report_day").agg(
        F.count("*").alias("observations"),
        reduce(and_, (F.min(name) < F.max(name) for name in FACTORS)).alias("all_vary"),
        *(F.covar_pop(*pair).alias("_with_".join(pair)) for pair in column_pairs),
    )

    def covariance(*pair: str) -> Column:
        return F.col("_with_".join(sorted(pair)))

    def determinant(replaced_factor: str | None = None) -> Column:
        columns = [
            "day_return" if name == replaced_factor else name for name in FACTORS
        ]
        return _determinant(
            [[covariance(row, column) for column in columns] for row in FACTORS]
        )

    variance_product = reduce(mul, (covariance(name, name) for name in FACTORS))
    is_solvable = F.col("all_vary") & (
        determinant() >= MIN_DETERMINANT * variance_product
    )
    coefficients = (
        F.struct(
            F.lit(name).alias("factor"),
            (determinant(name) / determinant()).alias("premium"),
        )
        for name in FACTORS
    )
    premiums = daily_covariances.filter(
        is_solvable & (F.col("observations") >= MIN_OBSERVATIONS)
    ).select("report_day", "observations", F.inline(F.array(*coefficients)))
    expanding_window = Window.partitionBy("factor").orderBy("report_day")
    return premiums.select(
        "report_day",
        "factor",
        "observations",
        "premium",
        F.avg("premium").over(expanding_window).alias("mean_premium"),
        (
            F.stddev_samp("premium").over(expanding_window)
            / F.sqrt(F.count("*").over(expanding_window))
        ).alias("standard_error"),
    )

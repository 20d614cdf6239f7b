"""Large-investor capital flows, as measured by the ranking's heat, and their divergence from forum sentiment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_capital_flows(snapshots: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Compute the net ``flow`` per day and stock from the day's latest valid heat reading, with derived metrics.

    Heat is a running total, so ``readings`` are counted and never summed. ``flow_share`` is the flow divided by the
    day's total absolute flow. ``run_days`` counts the stock's consecutive days with the same flow direction, skipping
    days without a flow. ``score`` is the next morning's sentiment score, which covers this day's posts. ``divergent``
    is true when score and flow have opposite signs, and null when the score is neutral or missing.
    """
    heat = F.col("heat")
    flow = F.col("flow")
    score = F.col("score")
    valid_rows = snapshots.filter((heat != 0) & (F.abs(heat) < float("inf")))
    readings = valid_rows.select(
        "row_id", "ingest_ts", "day", "code", "heat"
    ).distinct()
    latest_heat = F.max_by(heat, F.struct("ingest_ts", "row_id"))
    stock_window = Window.partitionBy("code").orderBy("day")
    is_run_start = ~(flow > 0).eqNullSafe(F.lag(flow > 0).over(stock_window))
    return (
        readings.groupBy("day", "code")
        .agg(F.count("*").alias("readings"), latest_heat.alias("flow"))
        .withColumn(
            "flow_share", flow / F.sum(F.abs(flow)).over(Window.partitionBy("day"))
        )
        .withColumn("run", F.count_if(is_run_start).over(stock_window))
        .withColumn(
            "run_days",
            F.row_number().over(Window.partitionBy("code", "run").orderBy("day")),
        )
        .join(
            sentiment.select(F.date_sub("report_day", 1).alias("day"), "code", "score"),
            ["day", "code"],
            "left",
        )
        .withColumn("divergent", F.when(score != 0, (flow > 0) != (score > 0)))
        .drop("run")
    )

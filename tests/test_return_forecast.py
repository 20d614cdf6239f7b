"""Tests for the daily return forecast: coverage, predictive power and absence of look-ahead bias."""

from datetime import datetime, time
from statistics import correlation

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_sql, values
from tickertide.cli import main
from tickertide.queries import ranking_sql, sentiment_sql


@pytest.mark.parametrize("dataset", ["large", "small", "odd"])
@pytest.mark.parametrize("query", ["return_forecast_job"])
def test_forecasts_cover_watched_stocks_start_at_zero_and_correlate_with_returns(
    result, datasets, query, dataset
):
    expected = run_sql(datasets[dataset], sentiment_sql.FORECAST_TARGETS)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in result], expected
    )
    days = sorted(
        {
            row["trade_day"]
            for row in run_sql(datasets[dataset], ranking_sql.DAILY_STOCK_RETURNS)
        }
    )
    assert all(abs(row["forecast"]) <= (row["report_day"] > days[0]) for row in result)
    if dataset == "large":
        eval_rows = [
            row
            for row in result
            if row["report_day"] >= days[25] and row["excess_return"] is not None
        ]
        assert (
            correlation(
                *(
                    [row[name] for row in eval_rows]
                    for name in ("forecast", "excess_return")
                )
            )
            > 0.12
        )


def test_forecast_does_not_depend_on_data_ingested_after_market_open(
    warehouse, results, datasets, tmp_path
):
    all_forecasts = results("return_forecast_job", "small").result()
    report_day = max(row["report_day"] for row in all_forecasts)
    is_before_open = pc.field("ingest_ts") < datetime.combine(report_day, time(9, 30))
    for name in (
        "news_items",
        "rank_history",
        "forum_titles",
        "model_replies",
        "quote_replies",
    ):
        # Keep a sample of the day's quotes so that it still counts as a trading day.
        is_sampled_quote = (
            pc.bit_wise_and(pc.field("quote_id"), 3) == 0
            if name == "quote_replies"
            else pc.scalar(False)
        )
        filtered = pq.read_table(f"{datasets['small']}/{name}.parquet").filter(
            is_before_open | is_sampled_quote
        )
        pq.write_table(filtered, tmp_path / f"{name}.parquet")
    date_args = ["--first-day", str(report_day), "--last-day", str(report_day)]
    main(
        [
            "forecast",
            "--input",
            str(tmp_path),
            "--output",
            warehouse.folder.path,
            *date_args,
        ]
    )

    expected = {
        row["code"]: row["forecast"]
        for row in all_forecasts
        if row["report_day"] == report_day
    }
    assert all(expected.values())
    assert dict(
        values(warehouse["return_forecasts"].read(), "code", "forecast")
    ) == pytest.approx(expected, abs=1e-12)

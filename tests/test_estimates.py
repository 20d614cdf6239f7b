"""Compare approximate query results with exact counts."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_sql
from tickertide.queries.common_sql import MARKET_PREFIX_SQL, RANK_ROWS, TITLE_ROWS
from tickertide.queries.forum_sql import TERM_OCCURRENCES

pytestmark = pytest.mark.parametrize("dataset", ["large", "odd"])


@pytest.mark.parametrize("query", ["approx_distinct_titles"])
def test_distinct_title_counts_are_within_five_percent(
    result, datasets, query, dataset
):
    exact = run_sql(
        datasets[dataset],
        f"""SELECT coalesce(code, 'ALL') AS stock, coalesce(month, 'ALL') AS period, count(DISTINCT title) AS titles
            FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM ({TITLE_ROWS})) GROUP BY CUBE (code, month)""",
    )
    estimates = {(row["code"], row["month"]): row["distinct_titles"] for row in result}
    assert len(result) == len(exact)
    for row in exact:
        assert estimates[row["stock"], row["period"]] == pytest.approx(
            row["titles"], rel=0.05, abs=2
        )


@pytest.mark.parametrize("query", ["approx_heat_quantiles"])
def test_heat_quantiles_are_observed_values_within_rank_tolerance(
    result, datasets, query, dataset
):
    exact = run_sql(
        datasets[dataset],
        f"""SELECT day, coalesce({MARKET_PREFIX_SQL.format(code="code")}, 'other') AS market, list(heat ORDER BY heat) AS heats
            FROM ({RANK_ROWS}) WHERE heat <> 0 AND isfinite(heat) GROUP BY ALL""",
    )
    readings = {(row["day"], row["market"]): row["heats"] for row in exact}
    assert len(result) == len(exact)
    for row in result:
        heats = readings[row["day"], row["market"]]
        assert row["readings"] == len(heats) and row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            tolerance = 0.01 * len(heats) + 1
            assert row[name] in heats
            min_rank = bisect_left(heats, row[name]) + 1
            max_rank = bisect_right(heats, row[name])
            assert min_rank - tolerance <= quantile * len(heats) <= max_rank + tolerance


@pytest.mark.parametrize("query", ["approx_frequent_terms"])
def test_frequent_terms_have_full_recall_and_bounded_count_error(
    result, datasets, query, dataset
):
    exact = run_sql(
        datasets[dataset],
        f"""SELECT day, term, count(*) AS count, sum(count(*)) OVER (PARTITION BY day)::BIGINT AS total
            FROM ({TERM_OCCURRENCES}) GROUP BY day, term QUALIFY count >= 0.004 * total""",
    )
    allowed = {(row["day"], row["term"]): row for row in exact}
    required = {
        key for key, row in allowed.items() if row["count"] * 200 >= row["total"]
    }
    assert required <= {(row["day"], row["term"]) for row in result} <= set(allowed)
    for row in result:
        expected = allowed[row["day"], row["term"]]
        assert row["total_terms"] == expected["total"]
        assert 0 <= row["estimate"] - expected["count"] <= 0.001 * expected["total"]

"""Jobs that maintain the popularity snapshots and the stock name history."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.stocks import code_of, market_or_other
from tickertide.operators import quotes, ranking
from tickertide.operators.ordering import last_row_per_key
from tickertide.operators.polls import failed_polls
from tickertide.plans.warehouse import Warehouse
from tickertide.session import cached, materialized, run_concurrently
from tickertide.sources.tables import Partitions, get_partition_values


def _extract_rejects(parsed_polls: DataFrame) -> DataFrame:
    """Return failed polls and items with an invalid stock code."""
    invalid_items = ranking.add_stock_code(
        ranking.explode_rank_items(parsed_polls)
    ).filter(F.col("code").isNull())
    rejected_items = invalid_items.withColumn("reason", F.lit("invalid_code"))
    return failed_polls(parsed_polls).unionByName(
        rejected_items, allowMissingColumns=True
    )


def _store_polls(
    warehouse: Warehouse,
    polls: DataFrame,
    days: Partitions,
    write_items: Callable[[DataFrame], None],
) -> None:
    """Parse the polls for ``days`` once, pass their items to ``write_items``, and add rejects to ``rejected_ranks``."""
    with cached(ranking.unpack_rank_polls(polls)) as parsed_polls:
        run_concurrently(
            warehouse.spark,
            lambda: write_items(ranking.explode_rank_items(parsed_polls)),
            lambda: warehouse["rejected_ranks"].insert_new(
                _extract_rejects(parsed_polls), ["poll_id", "pos"], days
            ),
        )


def record_rankings(
    warehouse: Warehouse, polls: DataFrame, quote_replies: DataFrame
) -> None:
    """Write complete days of ranking polls, with stock names, to ``rank_snapshots``, overwriting those partitions."""

    def write_items(items: DataFrame) -> None:
        with materialized(quotes.daily_names(quote_replies)) as names:
            warehouse["rank_snapshots"].replace(
                ranking.rank_snapshots(items, names), covering=polls
            )

    _store_polls(warehouse, polls, polls, write_items)


def update_daily_names(warehouse: Warehouse, input_dir: str) -> None:
    """Upsert unprocessed quotes into ``daily_names``, keeping the latest valid name per symbol and day."""

    def get_latest_names(names: DataFrame) -> DataFrame:
        return last_row_per_key(names, ["day", "symbol"], ["ingest_ts", "quote_id"])

    def upsert_names(quote_replies: DataFrame) -> None:
        warehouse["daily_names"].upsert(
            quotes.parse_quote_names(quote_replies),
            get_latest_names,
            partitions=quote_replies,
        )

    warehouse.catch_up("daily_names", input_dir, "quote_replies", upsert_names)


def apply_poll_load(warehouse: Warehouse, polls: DataFrame) -> None:
    """Insert new polls into ``rank_snapshots`` with names from ``daily_names``, reading only the affected days."""
    days = get_partition_values(polls)

    def write_items(items: DataFrame) -> None:
        names = (
            warehouse["daily_names"]
            .read_partitions(days)
            .select("day", "symbol", "name")
        )
        warehouse["rank_snapshots"].insert_new(
            ranking.rank_snapshots(items, names), ["poll_id", "pos"], days
        )

    _store_polls(warehouse, polls, days, write_items)


def apply_quote_load(warehouse: Warehouse, quote_replies: DataFrame) -> None:
    """Merge a load of new or late-arriving quotes into the slowly changing dimension ``stock_names``.

    A late quote may split a validity period, which requires the individual quotes around it, so these are kept in
    ``quote_names``. Only the affected days are re-read to recompute their ``name_runs``. Periods are then built from
    the runs (about one per symbol per hour). Each table is derived from the previous one, so loads are idempotent.
    """
    names_table = warehouse["quote_names"]
    runs_table = warehouse["name_runs"]
    days = get_partition_values(quote_replies)
    names_table.insert_new(
        quotes.parse_quote_names(quote_replies).distinct(), ["quote_id"], days
    )
    runs_table.replace(quotes.hourly_name_runs(names_table.read_partitions(days)))
    periods = quotes.build_name_periods(runs_table.read())
    warehouse["stock_names"].replace(
        periods.withColumn("market", market_or_other(code_of(F.col("symbol"))))
    )

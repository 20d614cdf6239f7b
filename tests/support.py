"""Helpers for building test inputs and comparing results. All news, stocks, posts and addresses are synthetic."""

import json
import math
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tickertide.sources.inputs import INPUT_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number):
    """Return a date in March 2024. In the test session's time zone, DST starts on the 10th (02:00 jumps to 03:00)."""
    return date(2024, 3, number)


def at(number, time_of_day="12:00"):
    return datetime.fromisoformat(f"{day(number)} {time_of_day}")


def arrow_table(schema, rows):
    fields = [
        column.split() for column in INPUT_SCHEMAS.get(schema, schema).split(", ")
    ]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def write_inputs(data_dir, **tables):
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.pop(name, [])), f"{data_dir}/{name}.parquet"
        )
    assert not tables
    return str(data_dir)


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table().to_pylist()


def records(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as sorted tuples, nulls first. For a single column, return plain values."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return repr(left) == repr(right)


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order and comparing floats with a tolerance."""

    def sort_key(row):
        cells = [row[name] for name in sorted(row)]
        return repr([cell for cell in cells if not isinstance(cell, float)]), repr(
            cells
        )

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert row.keys() == expected_row.keys()
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"{row} is not {expected_row}"


def data_files(table):
    """Return the paths of a table's Parquet files, relative to the table directory."""
    root = Path(table.folder.path)
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}


def news_body(*items):
    """Build a news poll response body from (id, digest) or (id, digest, showtime) tuples."""
    entries = [dict(zip(("id", "digest", "showtime"), item)) for item in items]
    return f"var feed={json.dumps({'LivesList': entries}, ensure_ascii=False)};"


def rank_body(*codes):
    return json.dumps(
        {"data": [{"sc": code, "rk": rank} for rank, code in enumerate(codes, 1)]}
    )


def quote_body(name, prev_close="10.0", last_price="11.0", trade_day="2024-03-01"):
    return f'var quote="{name},10.0,{prev_close},{last_price},12.0,9.0,100,{trade_day},15:00:00";\n'


def page_body(*titles):
    return "".join(
        f'<div class="tit_01"><a href="/post">{title}</a></div>' for title in titles
    ).encode("gbk")


def chat_body(content):
    """Build a mock chat response body. Non-string content is serialised as JSON."""
    text = (
        content if isinstance(content, str) else json.dumps(content, ensure_ascii=False)
    )
    return json.dumps({"choices": [{"message": {"content": text}}]})


def verdicts_body(*verdicts):
    """Build a mock chat response body from (code, sentiment) or (code, sentiment, name) tuples."""
    return chat_body(
        {
            "stocks": [
                dict(zip(("code", "sentiment", "name"), verdict))
                for verdict in verdicts
            ]
        }
    )

"""Python reference implementations of the queries that cannot be expressed in SQL. Each is named after its query."""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import datetime
from html.parser import HTMLParser
from itertools import permutations

import numpy as np

from tests.support import run_sql
from tickertide.queries import news_sql, ranking_sql, sentiment_sql


def _group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def _select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


class _TreeBuilder(HTMLParser):
    """Builds the element tree; an element's ``text`` is the text before its first child."""

    def __init__(self):
        super().__init__()
        self.elements = []
        self.open = [{"tag": None, "attributes": {}, "text": "", "children": 0}]

    def handle_starttag(self, tag, attrs):
        self.open[-1]["children"] += 1
        element = {
            "tag": tag,
            "attributes": dict(attrs),
            "text": "",
            "children": 0,
            "parent": self.open[-1],
        }
        self.elements.append(element)
        if tag not in ("br", "img", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        indices = [
            index for index, element in enumerate(self.open) if element["tag"] == tag
        ]
        if indices:
            del self.open[indices[-1] :]

    def handle_data(self, data):
        if not self.open[-1]["children"]:
            self.open[-1]["text"] += data


def extract_anchors(html):
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    links = [
        (element, element["parent"])
        for element in builder.elements
        if element["tag"] == "a"
    ]
    div_links = [
        a
        for a, parent in links
        if parent["tag"] == "div"
        and "tit_01" in (parent["attributes"].get("class") or "")
    ]
    table_links = [
        a
        for a, parent in links
        if parent["tag"] == "td" and "tid" in (a["attributes"].get("href") or "")
    ]
    return [
        ("A" if div_links else "B", link["text"] or None)
        for link in div_links or table_links
    ]


def _load_pages(data_dir):
    sql = "SELECT DISTINCT *, ingest_ts::DATE AS day FROM forum_pages WHERE http_status = 200 AND body IS NOT NULL"
    return [
        page | {"html": page["body"].decode("gbk", "replace")}
        for page in run_sql(data_dir, sql)
    ]


def _load_anchors(data_dir):
    return [
        page
        | {
            "pos": pos,
            "rank": pos,
            "rule": rule,
            "text": text,
            "title": (text or "").strip(),
        }
        for page in _load_pages(data_dir)
        for pos, (rule, text) in enumerate(extract_anchors(page["html"]), 1)
    ]


def decode_forum_pages(data_dir):
    pages = _select_columns(_load_pages(data_dir), "page_id", "day", "symbol", "html")
    return [
        p
        | {
            "char_count": len(p["html"]),
            "bad_count": p["html"].count("\N{REPLACEMENT CHARACTER}"),
        }
        for p in pages
    ]


def extract_title_anchors(data_dir):
    return _select_columns(_load_anchors(data_dir), "page_id", "pos", "rule", "text")


def rank_page_titles(data_dir):
    return _select_columns(
        [anchor for anchor in _load_anchors(data_dir) if anchor["pos"] <= 20],
        "page_id",
        "rank",
        "text",
    )


def clean_titles(data_dir):
    valid_anchors = [
        anchor
        for anchor in _load_anchors(data_dir)
        if anchor["pos"] <= 20 and len(anchor["title"]) >= 3
    ]
    return _select_columns(
        valid_anchors, "page_id", "day", "ingest_ts", "symbol", "rank", "title"
    )


def market_wide_comments(data_dir):
    latest_titles = []
    for titles in _group_rows(clean_titles(data_dir), "day", "symbol").values():
        _, latest_page_id = max(
            (title["ingest_ts"], title["page_id"]) for title in titles
        )
        latest_titles += [
            title for title in titles if title["page_id"] == latest_page_id
        ]
    return _select_columns(latest_titles, "day", "symbol", "rank", "title", "page_id")


def stream_forum_comments(data_dir):
    return market_wide_comments(data_dir)


def _mine_comments(data_dir, mode):
    comments = _group_rows(market_wide_comments(data_dir), "day", "symbol")
    targets = run_sql(
        data_dir,
        f"""SELECT day, code, arg_min(name, pos) AS name, forum_symbol AS symbol
            FROM ({ranking_sql.MINING_TARGETS}) JOIN ({ranking_sql.ADD_MARKET_SYMBOL}) USING (code)
            WHERE mode = '{mode}' GROUP BY ALL""",
    )
    joined = [
        target | comment
        for target in targets
        for comment in comments[target["day"], target["symbol"]]
    ]
    return _select_columns(joined, "day", "code", "rank", "name", "title", "page_id")


def forum_miner_job(data_dir):
    return _mine_comments(data_dir, "first")


def mine_target_comments(data_dir):
    return _mine_comments(data_dir, "latest")


def export_comment_csv(data_dir):
    return [
        {
            "file_path": f"{day:%Y_%m_%d}/{day:%Y_%m_%d}_{name.replace('/', '-')}_{code}.csv",
            "pos": pos,
        }
        | comment
        for (day, code, name), comments in _group_rows(
            forum_miner_job(data_dir), "day", "code", "name"
        ).items()
        for pos, comment in enumerate(
            sorted(
                _select_columns(comments, "rank", "title"), key=lambda row: row["rank"]
            ),
            1,
        )
    ]


def feed_health_daily(data_dir):
    feeds = {
        "news": ("news_polls", "poll_id", run_sql(data_dir, news_sql.PARSE_NEWS_FEED)),
        "rank": (
            "rank_polls",
            "poll_id",
            run_sql(data_dir, ranking_sql.PARSE_RANK_FEED),
        ),
        "quote": (
            "quote_replies",
            "quote_id",
            run_sql(data_dir, ranking_sql.PARSE_QUOTE_NAMES),
        ),
        "forum": ("forum_pages", "page_id", extract_title_anchors(data_dir)),
    }
    totals = defaultdict(Counter)
    for feed, (table, key, parsed) in feeds.items():
        record_counts = Counter(row[key] for row in parsed)
        for response in run_sql(
            data_dir,
            f"SELECT DISTINCT {key}, ingest_ts::DATE AS day, http_status FROM {table}",
        ):
            parse_outcome = "usable" if record_counts[response[key]] else "unusable"
            outcome = {None: "timeouts", 200: parse_outcome}.get(
                response["http_status"], "refused"
            )
            totals[feed, response["day"]].update(
                {"responses": 1, outcome: 1, "records": record_counts[response[key]]}
            )
    metrics = ("responses", "timeouts", "refused", "unusable", "usable", "records")
    return [
        {"feed": feed, "day": day} | {m: counts[m] for m in metrics}
        for (feed, day), counts in totals.items()
    ]


def _parse_or_none(text, pattern, convert):
    try:
        return convert(text) if re.fullmatch(pattern, text or "") else None
    except ValueError:
        return None


def _read_archive(data_dir, folder, path_pattern, header):
    """Return the valid and skipped records for one archive file type."""
    valid, skipped = [], []
    for file in run_sql(
        data_dir, f"SELECT * FROM archive_files WHERE contains(file_path, '{folder}')"
    ):
        path = file["file_path"]
        match = re.search(path_pattern, file["file_path"])
        day = match and _parse_or_none(
            match[1],
            ".+",
            lambda date_str: datetime.strptime(date_str, "%Y_%m_%d").date(),
        )
        try:
            text = file["body"].decode("utf-8-sig")
        except UnicodeDecodeError:
            text = None
        if not day or text is None:
            reason = (
                "not_utf8" if day else "invalid_date" if match else "unexpected_name"
            )
            skipped.append(
                {
                    "file_path": path,
                    "record_number": None,
                    "record": None,
                    "reason": reason,
                }
            )
            continue
        lines = io.StringIO(text, newline="").readlines()
        reader = csv.reader(lines, delimiter="|")
        start = 0
        index = 0
        for fields in reader:
            raw = "".join(lines[start : reader.line_num]).rstrip("\r\n")
            start = reader.line_num
            if index and len(fields) > len(header):
                skipped.append(
                    {
                        "file_path": path,
                        "record_number": index,
                        "record": raw,
                        "reason": "too_many_fields",
                    }
                )
            elif index and fields:
                padded = [field or None for field in fields] + [None] * len(header)
                valid.append(
                    {"file_path": path, "day": day} | dict(zip(header, padded))
                )
            index += bool(fields)
    return valid, skipped


_NEWS_FILES = (
    "bot1_data",
    r"/([\d_]{10})_bot1_raw\.csv$",
    ("datetime", "content", "target"),
)
_RANK_FILES = (
    "bot2_data",
    r"/([\d_]{10})_bot2_rank\.csv$",
    ("datetime", "rank", "code", "name", "heat"),
)
_COMMENT_FILES = ("bot3_data", r"/bot3_data/([\d_]{10})/[^/]*\.csv$", ("rank", "title"))


def skipped_archive_records(data_dir):
    return [
        row
        for spec in (_NEWS_FILES, _RANK_FILES, _COMMENT_FILES)
        for row in _read_archive(data_dir, *spec)[1]
    ]


def import_news_csv(data_dir):
    return _read_archive(data_dir, *_NEWS_FILES)[0]


def import_rank_csv(data_dir):
    def cast_fields(row):
        return {
            "datetime": _parse_or_none(
                row["datetime"],
                r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
                datetime.fromisoformat,
            ),
            "rank": _parse_or_none(row["rank"], r"-?\d+", int),
            "heat": _parse_or_none(row["heat"], r"[-.\d]+", float),
        }

    return [row | cast_fields(row) for row in _read_archive(data_dir, *_RANK_FILES)[0]]


def import_comment_csv(data_dir):
    def parse_file_name(row):
        file_name = row["file_path"].rpartition("/")[2]
        match = re.fullmatch(r".*_([^_]*)_([^_]*)\.csv", file_name)
        return {"name": match[1] if match else file_name, "code": match and match[2]}

    rows = _read_archive(data_dir, *_COMMENT_FILES)[0]
    return [
        row
        | parse_file_name(row)
        | {"rank": _parse_or_none(row["rank"], r"-?\d+", int)}
        for row in rows
    ]


def archive_keyword_summary(data_dir):
    def recency_key(row):
        return [(row[name] is not None, row[name]) for name in ("datetime", "content")]

    return [
        {"file_path": path, "target": target, "day": day, "frequency": len(rows)}
        | {"latest_content": max(rows, key=recency_key)["content"]}
        for (path, target, day), rows in _group_rows(
            import_news_csv(data_dir), "file_path", "target", "day"
        ).items()
        if target is not None
    ]


def merge_archive_ranks(data_dir):
    history = run_sql(
        data_dir,
        """SELECT date_trunc('second', ingest_ts) AS datetime, code, rk AS rank, stock_name AS name, heat,
                  'history' AS origin FROM rank_history ORDER BY row_id""",
    )
    archived = [
        row
        for row in import_rank_csv(data_dir)
        if row["datetime"] and re.fullmatch("[0-9]{6}", row["code"] or "")
    ]
    archived.sort(
        key=lambda row: [
            (row[name] is None, row[name])
            for name in ("file_path", "rank", "name", "heat")
        ]
    )
    deduplicated = [
        rows[0] for rows in _group_rows(history + archived, "datetime", "code").values()
    ]
    merged = [
        {"origin": "archive"} | row | {"day": row["datetime"].date()}
        for row in deduplicated
    ]
    return _select_columns(
        merged, "datetime", "code", "day", "rank", "name", "heat", "origin"
    )


def pagerank(groups):
    """Return degree, strength and PageRank per node of the co-occurrence graph, solving the linear system directly."""
    weights = Counter(pair for group in groups for pair in permutations(group, 2))
    nodes = sorted({node for node, _ in weights})
    if not nodes:
        return []
    adj = np.array([[weights[a, b] for b in nodes] for a in nodes])
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adj / adj.sum(0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return [
        {
            "code": node,
            "neighbours": int((row > 0).sum()),
            "strength": int(row.sum()),
            "centrality": float(centrality),
        }
        for node, row, centrality in zip(nodes, adj, scores)
    ]


def stock_news_centrality(data_dir):
    mentions = run_sql(
        data_dir,
        f"SELECT list(code) AS codes FROM ({news_sql.NEWS_STOCK_MENTIONS}) GROUP BY item_id",
    )
    return pagerank([row["codes"] for row in mentions])


def live_collection_job(data_dir):
    def get_latest(table):
        rows = run_sql(
            data_dir,
            f"SELECT #1 AS id, ingest_ts, symbol, http_status FROM {table} ORDER BY ingest_ts, id",
        )
        return {(row["ingest_ts"].date(), row["symbol"]): row for row in rows}

    def classify_response(response):
        return {200: "ok", None: "timeout"}.get(response.get("http_status"), "refused")

    quotes = get_latest("quote_replies")
    pages = get_latest("forum_pages")
    titles = _group_rows(clean_titles(data_dir), "page_id")
    names = {
        row["quote_id"]: row["name"]
        for row in run_sql(data_dir, ranking_sql.PARSE_QUOTE_NAMES)
    }
    rankings = run_sql(
        data_dir,
        f"FROM ({ranking_sql.CLEAN_STOCK_CODES}) ORDER BY ingest_ts, poll_id, pos",
    )
    stocks = []
    for (day,), items in _group_rows(rankings, "day").items():
        targets = [
            item["code"] for item in items if f"{item['ingest_ts']:%H:%M}" < "23:30"
        ][:5]
        for code in {item["code"] for item in items}:
            market = {"6": "sh", "0": "sz", "3": "sz", "4": "bj", "8": "bj"}.get(
                code[0], ""
            )
            quote, page = quotes.get((day, market + code), {}), pages.get(
                (day, market + code), {}
            )
            page_titles = [
                row["title"]
                for row in sorted(titles[page.get("id"),], key=lambda row: row["rank"])
            ]
            stocks.append(
                {
                    "day": day,
                    "code": code,
                    "quote_outcome": classify_response(quote) if market else None,
                    "name": names.get(market and quote.get("id"), "未知股票"),
                    "page_outcome": (
                        classify_response(page) if code in targets else None
                    ),
                    "titles": page_titles if code in targets else None,
                }
            )
    return stocks


def factor_premiums(data_dir):
    factors = ["sentiment", "attention", "news"]
    history = defaultdict(list)
    premiums = []
    for (day,), rows in sorted(
        _group_rows(
            run_sql(data_dir, sentiment_sql.FACTOR_EXPOSURES), "report_day"
        ).items()
    ):
        exposures = np.array([[row[name] for name in factors] for row in rows], float)
        if (
            len(rows) < 5
            or not np.ptp(exposures, axis=0).all()
            or np.linalg.det(np.corrcoef(exposures.T)) < 1e-6
        ):
            continue
        fit = np.linalg.lstsq(
            np.column_stack([exposures, np.ones(len(rows))]),
            [row["day_return"] for row in rows],
        )
        for name, premium in zip(factors, fit[0].tolist()):
            (series := history[name]).append(premium)
            std_error = (
                float(np.std(series, ddof=1) / len(series) ** 0.5)
                if len(series) > 1
                else None
            )
            stats = {
                "premium": premium,
                "mean_premium": float(np.mean(series)),
                "standard_error": std_error,
            }
            premiums.append(
                {"report_day": day, "factor": name, "observations": len(rows)} | stats
            )
    return premiums

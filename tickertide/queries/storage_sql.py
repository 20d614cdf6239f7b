"""DuckDB reference SQL over the input tables for the storage queries that need no file parser."""

from tickertide.queries.common_sql import RANK_ROWS
from tickertide.queries.news_sql import KEYWORD_SUMMARY, NEWS_KEYWORD_HITS

LAND_CAPTURED_PAYLOADS = """
WITH captures(feed, capture_id, ingest_ts, request_key, http_status, body) AS (
    SELECT 'news', poll_id, ingest_ts, NULL, http_status, encode(body) FROM news_polls
    UNION SELECT 'rank', poll_id, ingest_ts, NULL, http_status, encode(body) FROM rank_polls
    UNION SELECT 'quote', quote_id, ingest_ts, symbol, http_status, encode(body) FROM quote_replies
    UNION SELECT 'forum', page_id, ingest_ts, symbol, http_status, body FROM forum_pages
    UNION SELECT 'model', reply_id, ingest_ts, report_day::VARCHAR, http_status, encode(body) FROM model_replies
)
SELECT feed, capture_id, ingest_ts::DATE AS day, ingest_ts, request_key, octet_length(body) AS body_bytes,
       md5(body) AS body_md5
FROM captures WHERE http_status = 200 AND octet_length(body) > 0
"""

FEED_OUTAGES = """
WITH polls AS (
    SELECT 'news' AS feed, 300 AS patience, poll_id, ingest_ts, http_status FROM news_polls
    UNION SELECT 'rank', 3000, poll_id, ingest_ts, http_status FROM rank_polls
), gaps AS (
    SELECT feed, lag(ingest_ts) OVER (PARTITION BY feed ORDER BY ingest_ts) AS gap_start, ingest_ts AS gap_end
    FROM polls WHERE http_status = 200 QUALIFY gap_end > gap_start + to_seconds(patience)
)
SELECT g.feed, gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) // 1000000 AS gap_seconds,
       count(poll_id) AS failed_polls
FROM gaps g LEFT JOIN polls p ON p.feed = g.feed AND p.ingest_ts > gap_start AND p.ingest_ts < gap_end
GROUP BY g.feed, gap_start, gap_end
"""

EXPORT_NEWS_CSV = f"""
SELECT strftime(day, '%Y_%m_%d_bot1_raw.csv') AS file_name,
       row_number() OVER (PARTITION BY day ORDER BY ingest_ts, item_id) AS pos, datetime, content, target
FROM ({NEWS_KEYWORD_HITS})
"""

EXPORT_SUMMARY_CSV = f"""
SELECT strftime(day, '%Y_%m_%d_bot1_summary.csv') AS file_name,
       row_number() OVER (PARTITION BY day ORDER BY frequency DESC, target) AS pos, target, frequency, latest_content
FROM ({KEYWORD_SUMMARY})
"""

EXPORT_RANK_CSV = f"""
SELECT strftime(day, '%Y_%m_%d_bot2_rank.csv') AS file_name,
       row_number() OVER (PARTITION BY day ORDER BY ingest_ts, row_id) AS pos,
       strftime(ingest_ts, '%Y-%m-%d %H:%M:%S') AS datetime, rk AS rank, nullif(code, '') AS code,
       nullif(stock_name, '') AS name, heat
FROM ({RANK_ROWS})
"""

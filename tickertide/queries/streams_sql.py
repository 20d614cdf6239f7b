"""DuckDB reference SQL over the input tables for the final results of the streaming queries."""

from tickertide.queries.common_sql import RANK_ROWS
from tickertide.queries.news_sql import (
    KEYWORD_SUMMARY,
    KEYWORD_SUMMARY_JOB,
    NEWS_MONITOR_JOB,
)
from tickertide.queries.ranking_sql import RANK_RADAR_JOB
from tickertide.queries.sentiment_sql import STOCK_VERDICTS

STREAM_NEWS_MONITOR = NEWS_MONITOR_JOB

STREAM_POLL_SUMMARY_JOB = KEYWORD_SUMMARY_JOB

STREAM_KEYWORD_SUMMARY = KEYWORD_SUMMARY

STREAM_RANK_RADAR = RANK_RADAR_JOB

STREAM_ATTENTION_WINDOWS = f"""
SELECT window_start, code, count(*) AS appearances, min(rk) AS best_rank, avg(rk) AS mean_rank
FROM (
    SELECT code, rk, time_bucket(INTERVAL 30 MINUTE, ingest_ts) - to_minutes(unnest([0, 30])) AS window_start
    FROM ({RANK_ROWS})
) GROUP BY window_start, code
"""

STREAM_RANK_STINTS = f"""
WITH marked AS (
    SELECT *, ingest_ts > lag(ingest_ts) OVER (PARTITION BY code ORDER BY ingest_ts) + INTERVAL 15 MINUTE AS returned
    FROM ({RANK_ROWS})
), numbered AS (
    SELECT *, count(*) FILTER (returned) OVER (PARTITION BY code ORDER BY ingest_ts) AS stint FROM marked
)
SELECT code, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen, count(*) AS appearances, min(rk) AS best_rank
FROM numbered GROUP BY code, stint
"""

STREAM_RANKED_CRAWLS = """
WITH crawls AS (
    SELECT code, ingest_ts AS crawl_ts, count(title) AS title_count
    FROM (SELECT DISTINCT * FROM forum_titles) GROUP BY ALL
)
SELECT c.code, crawl_ts, title_count, max(r.ingest_ts) AS rank_ts, last(rk ORDER BY r.ingest_ts, row_id) AS rank
FROM crawls c LEFT JOIN (SELECT * FROM rank_history WHERE rk IS NOT NULL) r
  ON r.code = c.code AND r.ingest_ts BETWEEN crawl_ts - INTERVAL 6 HOUR AND crawl_ts
GROUP BY c.code, crawl_ts, title_count
"""

STREAM_CURRENT_SENTIMENT = f"""
SELECT code, report_day, reply_id, name, sentiment, reason
FROM ({STOCK_VERDICTS}) WHERE regexp_full_match(code, '[0-9]{{6}}')
QUALIFY row_number() OVER (PARTITION BY code ORDER BY report_day DESC, ingest_ts DESC, reply_id DESC, pos) = 1
"""

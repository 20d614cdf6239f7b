"""DuckDB SQL equivalents of the forum queries that need no HTML parsing, run against the input tables."""

from tickertide.queries.common_sql import TITLE_ROWS
from tickertide.queries.ranking_sql import BUILD_FETCH_REQUESTS

FETCH_FORUM_PAGES = f"""
WITH answers AS (
    SELECT ingest_ts::DATE AS day, symbol, http_status, body FROM forum_pages
    QUALIFY row_number() OVER (PARTITION BY day, symbol ORDER BY ingest_ts DESC, page_id DESC) = 1
)
SELECT day, symbol, url,
       CASE WHEN http_status = 200 THEN 'ok' WHEN http_status <> 200 THEN 'refused' ELSE 'timeout' END AS outcome,
       http_status, CASE WHEN http_status = 200 THEN md5(body) END AS body_md5
FROM (SELECT DISTINCT day, symbol, url FROM ({BUILD_FETCH_REQUESTS}) WHERE kind = 'forum') r
LEFT JOIN answers USING (day, symbol)
"""

UPSERT_DAILY_COMMENTS = f"""
SELECT title_id, day, code, ingest_ts, stock_name AS name, title_rank AS rank, title
FROM ({TITLE_ROWS}) QUALIFY ingest_ts = max(ingest_ts) OVER (PARTITION BY day, code)
"""

TOP_TITLES_PER_STOCK = f"""
SELECT *, row_number() OVER (PARTITION BY day, code ORDER BY rank NULLS LAST, title_id)::INT AS place
FROM ({UPSERT_DAILY_COMMENTS}) QUALIFY place <= 10
"""

COMMENT_BLOCKS = f"""
WITH stocks AS (
    SELECT day, code, coalesce(first(name ORDER BY place), '未知股票') AS name, count(*)::INT AS title_count,
           string_agg(replace(title, chr(10), ' ') || chr(10), '' ORDER BY place) AS lines
    FROM ({TOP_TITLES_PER_STOCK}) GROUP BY day, code
)
SELECT day, code, name, title_count, chr(10) || '=== ' || name || ' ===' || chr(10) || lines AS block FROM stocks
"""

CONCAT_COMMENT_BLOCKS = f"""
SELECT day, list(code ORDER BY code) AS codes, count(*)::INT AS stock_count, sum(title_count)::BIGINT AS title_count,
       string_agg(block, '' ORDER BY code) AS comment_text
FROM ({COMMENT_BLOCKS}) GROUP BY day
"""

FORUM_FRESH_TITLES = """
WITH seen AS (
    SELECT *, ingest_ts::DATE AS day, min(ingest_ts::DATE) OVER (PARTITION BY code, title) AS first_day
    FROM forum_titles
)
SELECT day, code, count(DISTINCT ingest_ts) AS crawls, count(DISTINCT title) AS titles,
       count(DISTINCT title) FILTER (day = first_day) AS fresh_titles, fresh_titles / nullif(titles, 0) AS fresh_share
FROM seen GROUP BY day, code
"""

CROSS_POSTED_TITLES = f"""
SELECT day, title, count(DISTINCT code) AS stock_count, list(DISTINCT code ORDER BY code) AS codes,
       count(*) AS sightings, min(ingest_ts) AS first_seen
FROM ({TITLE_ROWS}) GROUP BY day, title HAVING stock_count >= 3
"""

TERM_OCCURRENCES = rf"""
SELECT * FROM (
    SELECT day, code, title, substring(title, unnest(range(1, length(title))), 2) AS term FROM ({TITLE_ROWS})
) WHERE regexp_full_match(term, '[\x{{4e00}}-\x{{9fff}}]{{2}}')
"""

STOCK_TITLE_TERMS = f"""
WITH usage AS (
    SELECT code, term, count(DISTINCT title) AS title_count, count(*) OVER (PARTITION BY term) AS stock_count
    FROM ({TERM_OCCURRENCES}) GROUP BY code, term
), scored AS (
    SELECT *, title_count * ln((SELECT count(DISTINCT code) FROM ({TITLE_ROWS})) / stock_count) AS score FROM usage
)
SELECT *, row_number() OVER (PARTITION BY code ORDER BY round(score, 6) DESC, term)::INT AS place
FROM scored QUALIFY place <= 10
"""

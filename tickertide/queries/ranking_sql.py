"""DuckDB SQL equivalents of the ranking and quote queries, run against the input tables."""

from tickertide.queries.common_sql import MARKET_PREFIX_SQL, RANK_ROWS, WHITESPACE_SQL

PARSE_RANK_FEED = f"""
WITH lists AS (
    SELECT poll_id, ingest_ts, json_extract(CASE WHEN json_valid(body) THEN body END, '$.data[*]') AS items
    FROM (SELECT DISTINCT * FROM rank_polls WHERE http_status = 200)
), items AS (
    SELECT poll_id, ingest_ts, unnest(items) AS item, generate_subscripts(items, 1)::INT AS pos FROM lists
), cleaned AS (
    SELECT *, coalesce(item ->> 'sc', '') AS sc, trim(replace(replace(sc, 'SZ', ''), 'SH', ''), {WHITESPACE_SQL}) AS rest
    FROM items
)
SELECT poll_id, pos, ingest_ts, sc, try_cast(item ->> 'rk' AS INT) AS rank,
       try_cast(item ->> 'mainForce' AS DOUBLE) AS main_force,
       CASE WHEN regexp_full_match(rest, '[0-9]{{6}}') THEN rest END AS code,
       {MARKET_PREFIX_SQL.format(code="code")} || code AS symbol
FROM cleaned
"""

CLEAN_STOCK_CODES = f"SELECT * EXCLUDE (symbol), ingest_ts::DATE AS day FROM ({PARSE_RANK_FEED}) WHERE code IS NOT NULL"

STAMP_RANK_SNAPSHOTS = f"""
SELECT * EXCLUDE (sc, main_force), date_trunc('second', ingest_ts) AS datetime, coalesce(main_force, 0) AS heat
FROM ({CLEAN_STOCK_CODES})
"""

PARSE_QUOTE_NAMES = """
SELECT DISTINCT quote_id, ingest_ts::DATE AS day, ingest_ts, symbol, regexp_replace(symbol, '^(sh|sz|bj)', '') AS code,
       split_part(split_part(body, '="', 2), ',', 1) AS name
FROM quote_replies
WHERE http_status = 200 AND contains(split_part(body, '="', 2), ',') AND length(name) BETWEEN 1 AND 9
"""

ENRICH_STOCK_NAMES = f"""
WITH named AS (
    SELECT day, symbol, last(name ORDER BY ingest_ts, quote_id) AS name FROM ({PARSE_QUOTE_NAMES}) GROUP BY day, symbol
)
SELECT i.*, coalesce(n.name, '未知股票') AS name
FROM ({CLEAN_STOCK_CODES}) i LEFT JOIN named n ON n.day = i.day AND n.symbol = {MARKET_PREFIX_SQL.format(code="i.code")} || i.code
"""

RANK_RADAR_JOB = f"""
SELECT poll_id, pos, day, date_trunc('second', ingest_ts) AS datetime, rank, code, name, coalesce(main_force, 0) AS heat
FROM ({ENRICH_STOCK_NAMES})
"""

STOCK_NAME_HISTORY = f"""
WITH marked AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER (PARTITION BY symbol ORDER BY ingest_ts, quote_id) AS renamed
    FROM ({PARSE_QUOTE_NAMES})
), numbered AS (
    SELECT *, sum(renamed::INT) OVER (PARTITION BY symbol ORDER BY ingest_ts, quote_id)::INT AS version FROM marked
)
SELECT symbol, version, name, min(ingest_ts) AS valid_from,
       lead(min(ingest_ts)) OVER (PARTITION BY symbol ORDER BY version) AS valid_to, count(*) AS quotes
FROM numbered GROUP BY symbol, version, name
"""

DAILY_STOCK_RETURNS = r"""
WITH split AS (
    SELECT *, string_split(regexp_extract(body, '"([^"]*)"', 1), ',') AS fields
    FROM quote_replies WHERE http_status = 200
), priced AS (
    SELECT ingest_ts, quote_id, regexp_replace(symbol, '^(sh|sz|bj)', '') AS code,
           try_cast(fields[8] AS DATE) AS trade_day, try_cast(fields[3] AS DOUBLE) AS prev_close,
           try_cast(fields[4] AS DOUBLE) AS last_price
    FROM split WHERE regexp_full_match(fields[3], '[0-9.]+') AND regexp_full_match(fields[4], '[0-9.]+')
                 AND regexp_full_match(fields[8], '\d{4}-\d\d-\d\d')
)
SELECT code, trade_day, prev_close, last_price, last_price / prev_close - 1 AS day_return
FROM priced WHERE prev_close > 0 AND last_price > 0 AND trade_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, trade_day ORDER BY ingest_ts DESC, quote_id DESC) = 1
"""

MINING_TARGETS = f"""
WITH known AS (
    SELECT *, rank() OVER (PARTITION BY day ORDER BY ingest_ts DESC, snapshot_id DESC) = 1 AS is_latest
    FROM ({RANK_ROWS}) WHERE ingest_ts::TIME < TIME '23:30:00'
), candidates AS (
    SELECT *, 'first' AS mode FROM known UNION ALL SELECT *, 'latest' FROM known WHERE is_latest
)
SELECT day, mode, row_number() OVER (PARTITION BY day, mode ORDER BY ingest_ts, row_id)::INT AS pos, code,
       stock_name AS name
FROM candidates QUALIFY pos <= 5
"""

ADD_MARKET_SYMBOL = f"""
SELECT code, {MARKET_PREFIX_SQL.format(code="code")} || code AS quote_symbol,
       concat({MARKET_PREFIX_SQL.format(code="padded")}, padded) AS forum_symbol
FROM (SELECT DISTINCT code, repeat('0', greatest(6 - length(code), 0)) || code AS padded FROM rank_history)
"""

BUILD_FETCH_REQUESTS = f"""
WITH stocks AS (SELECT DISTINCT day, s.* FROM ({RANK_ROWS}) r JOIN ({ADD_MARKET_SYMBOL}) s USING (code))
SELECT day, code, 'quote' AS kind, quote_symbol AS symbol, 'https://quotes.example/list=' || symbol AS url
FROM stocks WHERE quote_symbol IS NOT NULL
UNION ALL
SELECT day, code, 'forum', forum_symbol, 'https://forum.example/?s=bar&name=' || forum_symbol FROM stocks
"""

CRAWL_FRONTIER = f"""
WITH answers AS (
    SELECT ingest_ts::DATE AS day, 'quote' AS kind, symbol FROM quote_replies WHERE http_status = 200
    UNION SELECT ingest_ts::DATE, 'forum', symbol FROM forum_pages WHERE http_status = 200
)
SELECT r.*, a.symbol IS NOT NULL AS captured
FROM ({BUILD_FETCH_REQUESTS}) r LEFT JOIN answers a ON a.day = r.day AND a.kind = r.kind AND a.symbol = r.symbol
"""

STOCK_ATTENTION_DAILY = f"""
WITH listings AS (
    SELECT day, ingest_ts, snapshot_id, code, min(rk) AS rank FROM ({RANK_ROWS}) GROUP BY ALL
), days AS (
    SELECT day, count(DISTINCT (ingest_ts, snapshot_id)) AS taken FROM listings GROUP BY day
)
SELECT day, code, count(*) AS snapshots, count(*) / taken AS presence, count(*) FILTER (rank <= 10) AS top_ten,
       min(rank) AS best_rank, avg(rank) AS mean_rank,
       first(rank ORDER BY ingest_ts, snapshot_id) FILTER (rank IS NOT NULL) AS first_rank,
       last(rank ORDER BY ingest_ts, snapshot_id) FILTER (rank IS NOT NULL) AS last_rank
FROM listings JOIN days USING (day) GROUP BY day, code, taken
"""

RANK_MOVES = """
WITH listings AS (
    SELECT ingest_ts, snapshot_id, code, min(rk) AS rank, dense_rank() OVER (ORDER BY ingest_ts, snapshot_id) AS step
    FROM rank_history WHERE rk IS NOT NULL GROUP BY ingest_ts, snapshot_id, code
), compared AS (
    SELECT * FROM (SELECT step + 1 AS step, code, rank AS old_rank FROM listings) o
    FULL JOIN (SELECT step, code, rank AS new_rank FROM listings) n USING (step, code)
)
SELECT ingest_ts, snapshot_id, code, old_rank, new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            WHEN new_rank < old_rank THEN 'rose' ELSE 'fell' END AS move
FROM compared JOIN (SELECT DISTINCT step, ingest_ts, snapshot_id FROM listings) s USING (step)
WHERE step > 1 AND old_rank IS DISTINCT FROM new_rank
"""

HOT_LIST_STREAKS = f"""
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY day) AS number FROM ({RANK_ROWS})), hot AS (
    SELECT code, day, min(rk) AS rank, number - row_number() OVER (PARTITION BY code ORDER BY day) AS streak
    FROM numbered WHERE rk <= 10 GROUP BY code, day, number
)
SELECT code, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days, min(rank) AS best_rank,
       max(day) = (SELECT max(day) FROM numbered) AS ongoing
FROM hot GROUP BY code, streak
"""

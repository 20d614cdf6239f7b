"""DuckDB SQL equivalents of the news queries, run against the input tables."""

from tickertide.queries.common_sql import WHITESPACE_SQL

PARSE_NEWS_FEED = r"""
WITH embedded AS (
    SELECT DISTINCT poll_id, ingest_ts, regexp_extract(body, '\{.*\}') AS text FROM news_polls WHERE http_status = 200
), lists AS (
    SELECT poll_id, ingest_ts, json_extract(CASE WHEN json_valid(text) THEN text END, '$.LivesList[*]') AS items
    FROM embedded
), items AS (
    SELECT poll_id, ingest_ts, unnest(items) AS item, generate_subscripts(items, 1)::INT AS pos FROM lists
)
SELECT poll_id, pos, ingest_ts::DATE AS day, ingest_ts,
       item ->> 'id' AS news_id, item ->> 'showtime' AS showtime, item ->> 'digest' AS digest
FROM items
"""

WATCHED_KEYWORDS = rf"""
WITH versions AS (
    SELECT saved_ts AS valid_from, lead(saved_ts) OVER (ORDER BY saved_ts, version_id) AS valid_to,
           regexp_split_to_array(body, '\r\n|\r|\n') AS lines
    FROM keyword_files
), lines AS (
    SELECT valid_from, valid_to, trim(unnest(lines), {WHITESPACE_SQL}) AS keyword, generate_subscripts(lines, 1) AS line
    FROM versions WHERE valid_from IS DISTINCT FROM valid_to
)
SELECT valid_from, valid_to, row_number() OVER (PARTITION BY valid_from ORDER BY min(line))::INT AS priority, keyword
FROM lines WHERE keyword <> '' GROUP BY valid_from, valid_to, keyword
"""

_LATEST_KEYWORDS = (
    f"SELECT priority, keyword FROM ({WATCHED_KEYWORDS}) WHERE valid_to IS NULL"
)

_KEYWORD_MATCH_JOIN = f"""({WATCHED_KEYWORDS}) k
ON ingest_ts >= valid_from AND ingest_ts < coalesce(valid_to, 'infinity') AND contains(digest, keyword)"""

_HIT_TEXT_COLUMNS = """strftime(day, '%Y_%m_%d') || ' ' || coalesce(showtime, strftime(ingest_ts, '%H:%M:%S')) AS datetime,
       replace(replace(digest, chr(10), ' '), chr(13), '') AS content"""

DROP_EMPTY_NEWS = "SELECT DISTINCT * FROM news_items WHERE digest <> ''"

DEDUP_NEWS = f"""
SELECT item_id, ingest_ts::DATE AS day, ingest_ts, news_id, showtime, digest, count(*) OVER same_item AS sightings
FROM ({DROP_EMPTY_NEWS})
WINDOW same_item AS (PARTITION BY ingest_ts::DATE, news_id)
QUALIFY row_number() OVER (same_item ORDER BY ingest_ts, item_id) = 1
"""

TAG_FIRST_KEYWORD = f"""
SELECT item_id, day, ingest_ts, news_id, showtime, digest, arg_min(keyword, priority) AS target
FROM ({DEDUP_NEWS}) s JOIN {_KEYWORD_MATCH_JOIN} GROUP BY ALL
"""

NEWS_KEYWORD_HITS = f"SELECT item_id, day, ingest_ts, news_id, {_HIT_TEXT_COLUMNS}, target FROM ({TAG_FIRST_KEYWORD})"

KEYWORD_SUMMARY = f"""
SELECT day, target, count(*) AS frequency, last(content ORDER BY datetime, ingest_ts, item_id) AS latest_content
FROM ({NEWS_KEYWORD_HITS}) GROUP BY day, target
"""

KEYWORD_FREQUENCY = f"SELECT day, target, frequency FROM ({KEYWORD_SUMMARY})"

LATEST_PER_KEYWORD = f"SELECT day, target, latest_content FROM ({KEYWORD_SUMMARY})"

REFRESH_KEYWORD_SUMMARY = KEYWORD_SUMMARY

NEWS_MONITOR_JOB = f"""
WITH stories AS (
    SELECT * FROM ({PARSE_NEWS_FEED}) WHERE digest <> ''
    QUALIFY row_number() OVER (PARTITION BY day, news_id ORDER BY ingest_ts, poll_id, pos) = 1
)
SELECT poll_id, pos, day, ingest_ts, news_id, {_HIT_TEXT_COLUMNS}, arg_min(keyword, priority) AS target
FROM stories JOIN {_KEYWORD_MATCH_JOIN} GROUP BY ALL
"""

KEYWORD_SUMMARY_JOB = f"""
SELECT day, target, count(*) AS frequency,
       last(content ORDER BY datetime, ingest_ts, poll_id, pos) AS latest_content,
       row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, target)::INT AS place
FROM ({NEWS_MONITOR_JOB}) GROUP BY day, target
"""

RETAG_NEWS_HISTORY = f"""
WITH retagged AS (
    SELECT item_id, day, arg_min(keyword, priority) AS new_target
    FROM ({DEDUP_NEWS}) s JOIN ({_LATEST_KEYWORDS}) k ON contains(digest, keyword) GROUP BY ALL
)
SELECT item_id, day, target AS old_target, new_target,
       CASE WHEN target IS NULL THEN 'added' WHEN new_target IS NULL THEN 'removed' ELSE 'moved' END AS change
FROM ({TAG_FIRST_KEYWORD}) t FULL JOIN retagged USING (item_id, day)
WHERE target IS DISTINCT FROM new_target
"""

KEYWORD_SHADOWING = f"""
WITH matched AS (
    SELECT day, keyword, priority = min(priority) OVER (PARTITION BY item_id) AS won
    FROM ({DEDUP_NEWS}) s JOIN {_KEYWORD_MATCH_JOIN}
)
SELECT day, keyword, count(*) AS matches, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS shadowed
FROM matched GROUP BY day, keyword
"""

KEYWORD_COOCCURRENCE = f"""
WITH stories AS ({DEDUP_NEWS}), matched AS (
    SELECT item_id, keyword, count(*) OVER (PARTITION BY keyword) AS stories
    FROM stories JOIN ({_LATEST_KEYWORDS}) k ON contains(digest, keyword)
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS together, a.stories AS count_a,
       b.stories AS count_b, count(*) * (SELECT count(*) FROM stories) / (a.stories * b.stories) AS lift
FROM matched a JOIN matched b ON a.item_id = b.item_id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.stories, b.stories
"""

KEYWORD_BURSTS = f"""
WITH counts AS ({KEYWORD_FREQUENCY}), baseline AS (
    SELECT day, target, frequency, day - unnest(range(1, 8))::INT AS earlier FROM counts
)
SELECT b.day, b.target, b.frequency, avg(coalesce(c.frequency, 0)) AS baseline_mean,
       stddev_samp(coalesce(c.frequency, 0)) AS baseline_sd,
       (b.frequency - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM baseline b LEFT JOIN counts c ON c.target = b.target AND c.day = b.earlier
GROUP BY b.day, b.target, b.frequency
"""

NEWS_REVISIONS = f"""
SELECT news_id, row_number() OVER (PARTITION BY news_id ORDER BY min((ingest_ts, item_id)))::INT AS version, digest,
       min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen, count(*) AS sightings
FROM ({DROP_EMPTY_NEWS}) WHERE news_id IS NOT NULL GROUP BY news_id, digest
QUALIFY count(*) OVER (PARTITION BY news_id) > 1
"""

NEWS_CAPTURE_DELAY = r"""
WITH firsts AS (
    SELECT ingest_ts::DATE AS day, date_trunc('second', ingest_ts) AS captured, showtime
    FROM news_items WHERE news_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY ingest_ts, item_id) = 1
), timed AS (
    SELECT day, captured,
           CASE WHEN regexp_full_match(showtime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(showtime, '%Y-%m-%d %H:%M:%S') END AS dated,
           CASE WHEN regexp_full_match(showtime, '\d\d:\d\d:\d\d')
                THEN try_strptime(day || ' ' || showtime, '%Y-%m-%d %H:%M:%S') END AS clock,
           coalesce(dated, if(clock > captured + INTERVAL 1 HOUR, clock - INTERVAL 1 DAY, clock)) AS published,
           date_diff('second', published, captured) AS delay
    FROM firsts
), days AS (
    SELECT day, count(*) AS stories, count(delay) AS n, list(delay ORDER BY delay NULLS LAST) AS delays
    FROM timed GROUP BY day
)
SELECT day, stories, stories - n AS unparsed, delays[(n + 1) // 2] AS median_seconds,
       delays[(19 * n + 19) // 20] AS p95_seconds, delays[n] AS max_seconds
FROM days
"""

NEWS_STOCK_MENTIONS = f"""
SELECT item_id, code, day, ingest_ts, first(stock_name ORDER BY length(stock_name) DESC, stock_name) AS name
FROM ({DEDUP_NEWS}) s
JOIN (SELECT DISTINCT code, stock_name FROM rank_history WHERE stock_name NOT IN ('', '未知股票')) n
  ON contains(digest, stock_name)
GROUP BY item_id, code, day, ingest_ts
"""

NEWS_RANK_REACTION = f"""
SELECT m.item_id, m.code, m.ingest_ts,
       last(rk ORDER BY r.ingest_ts, row_id) FILTER (r.ingest_ts <= m.ingest_ts) AS rank_before,
       first(rk ORDER BY r.ingest_ts, row_id) FILTER (r.ingest_ts >= m.ingest_ts + INTERVAL 1 HOUR) AS rank_after,
       rank_before - rank_after AS climb
FROM ({NEWS_STOCK_MENTIONS}) m
LEFT JOIN (SELECT * FROM rank_history WHERE rk IS NOT NULL) r
  ON r.code = m.code AND r.ingest_ts BETWEEN m.ingest_ts - INTERVAL 24 HOUR AND m.ingest_ts + INTERVAL 24 HOUR
GROUP BY m.item_id, m.code, m.ingest_ts
"""

NEWS_STORY_THREADS = f"""
WITH RECURSIVE used AS (
    SELECT news_id, digest, min(ingest_ts) AS first_seen FROM news_items
    WHERE news_id IS NOT NULL AND trim(digest, {WHITESPACE_SQL}) <> '' GROUP BY ALL
), links AS (
    SELECT DISTINCT a.news_id, b.news_id AS other FROM used a JOIN used b USING (digest)
), reached AS (
    SELECT * FROM links UNION SELECT r.news_id, l.other FROM reached r JOIN links l ON l.news_id = r.other
)
SELECT r.news_id, min(other) AS thread_id, count(DISTINCT other) AS thread_size, min(first_seen) AS thread_start
FROM reached r JOIN used u ON u.news_id = r.other GROUP BY r.news_id
"""

"""DuckDB reference SQL over the input tables for the report queries whose output has no prompts or markup."""

from tickertide.queries.common_sql import RANK_ROWS
from tickertide.queries.forum_sql import CONCAT_COMMENT_BLOCKS
from tickertide.queries.news_sql import NEWS_KEYWORD_HITS
from tickertide.queries.sentiment_sql import NEWS_FOCUS_ITEMS, REPLY_TEXTS

NEWS_LOOKBACK = f"""
WITH hits AS ({NEWS_KEYWORD_HITS})
SELECT *, day + 1 AS report_day FROM hits UNION ALL SELECT *, day FROM hits WHERE hour(ingest_ts) < 6
"""

REPORT_RECENT_NEWS = f"""
SELECT report_day, row_number() OVER (PARTITION BY report_day ORDER BY ingest_ts, item_id)::INT AS pos,
       item_id, datetime, content, target
FROM (
    SELECT * FROM ({NEWS_LOOKBACK})
    QUALIFY row_number() OVER (PARTITION BY report_day ORDER BY ingest_ts DESC, item_id DESC) <= 20
)
"""

_TERMS_AND_NUMBERS = r"""
list_distinct([text[n:n + 1] FOR n IN range(1, length(text))
               IF regexp_full_match(text[n:n + 1], '[\x{4e00}-\x{9fff}]{2}')]) AS terms,
regexp_extract_all(text, '[0-9]+(\.[0-9]+)*') AS figures
"""

FOCUS_SOURCE_CHECK = f"""
WITH focus AS (SELECT *, {_TERMS_AND_NUMBERS} FROM (SELECT *, focus_text AS text FROM ({NEWS_FOCUS_ITEMS}))),
sources AS (SELECT *, {_TERMS_AND_NUMBERS} FROM (SELECT *, content AS text FROM ({REPORT_RECENT_NEWS}))),
closest AS (
    SELECT reply_id, f.pos, item_id, target, len(list_intersect(f.terms, s.terms)) / len(f.terms) AS support
    FROM focus f JOIN sources s USING (report_day) WHERE list_has_any(f.terms, s.terms)
    QUALIFY row_number() OVER (PARTITION BY reply_id, f.pos ORDER BY support DESC, s.pos DESC) = 1
), given AS (SELECT report_day, flatten(list(figures)) AS known FROM sources GROUP BY ALL)
SELECT reply_id, pos, report_day, item_id, target, coalesce(support, 0) AS support,
       list_sort([figure FOR figure IN list_distinct(figures) IF NOT list_contains(coalesce(known, []), figure)])
           AS unsourced_figures
FROM focus LEFT JOIN closest USING (reply_id, pos) LEFT JOIN given USING (report_day)
"""

_USABLE_RANKS = f"""
WITH ranks AS ({RANK_ROWS}), early AS (SELECT *, day AS report_day FROM ranks WHERE hour(ingest_ts) < 6)
SELECT * FROM early UNION ALL SELECT *, day + 1 FROM ranks WHERE day + 1 NOT IN (SELECT report_day FROM early)
"""

RESOLVE_RANK_DAY = f"SELECT DISTINCT report_day, day AS rank_day FROM ({_USABLE_RANKS})"

REPORT_HOT_LIST = f"""
SELECT report_day, row_number() OVER (PARTITION BY report_day ORDER BY ingest_ts, row_id)::INT AS pos,
       day AS rank_day, code, stock_name AS name, heat
FROM ({_USABLE_RANKS}) QUALIFY pos <= 10
"""

HOT_LIST = f"""
SELECT report_day, row_number() OVER (PARTITION BY report_day, ingest_ts, snapshot_id ORDER BY row_id)::INT AS pos,
       day AS rank_day, code, stock_name AS name, heat
FROM ({_USABLE_RANKS})
QUALIFY pos <= 10 AND rank() OVER (PARTITION BY report_day ORDER BY ingest_ts DESC, snapshot_id DESC) = 1
"""

COLLECT_RECORDS = f"""
SELECT report_day, list(struct_pack(code, name, heat) ORDER BY pos) AS hot FROM ({REPORT_HOT_LIST}) GROUP BY report_day
"""

ALIGN_REPORT_INPUTS = f"""
WITH recent AS (
    SELECT report_day, list(struct_pack(datetime, content, target) ORDER BY pos) AS news
    FROM ({REPORT_RECENT_NEWS}) GROUP BY report_day
)
SELECT report_day, coalesce(news, []) AS news, coalesce(hot, []) AS hot, coalesce(stock_count, 0) AS stock_count,
       comment_text
FROM recent
FULL JOIN ({COLLECT_RECORDS}) h USING (report_day)
FULL JOIN (SELECT *, day + 1 AS report_day FROM ({CONCAT_COMMENT_BLOCKS})) c USING (report_day)
"""

REPORT_INPUTS = f"SELECT * FROM ({ALIGN_REPORT_INPUTS}) WHERE len(news) > 0 OR comment_text IS NOT NULL"

BATCH_MODEL_CALLS = f"""
SELECT report_day,
       CASE WHEN reply_id IS NULL THEN 'skipped' WHEN content IS NULL THEN 'failed' ELSE 'answered' END AS outcome,
       reply_id, content
FROM (SELECT report_day FROM ({REPORT_INPUTS})) i LEFT JOIN ({REPLY_TEXTS}) r USING (report_day)
QUALIFY row_number() OVER (PARTITION BY report_day ORDER BY ingest_ts DESC, reply_id DESC) = 1
"""

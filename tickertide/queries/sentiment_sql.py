"""DuckDB reference SQL over the input tables for the reply and factor queries."""

from tickertide.queries.common_sql import RANK_ROWS, WHITESPACE_SQL
from tickertide.queries.forum_sql import COMMENT_BLOCKS, FORUM_FRESH_TITLES
from tickertide.queries.news_sql import NEWS_KEYWORD_HITS, NEWS_STOCK_MENTIONS
from tickertide.queries.ranking_sql import (
    DAILY_STOCK_RETURNS,
    HOT_LIST_STREAKS,
    STOCK_ATTENTION_DAILY,
)

REPLY_TEXTS = """
SELECT reply_id, ingest_ts, report_day, CASE WHEN json_type(answer) = 'VARCHAR' THEN answer ->> '$' END AS content
FROM (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.choices[0].message.content') AS answer
    FROM (SELECT DISTINCT * FROM model_replies)
)
"""

_ANALYSES = f"""
WITH unfenced AS (
    SELECT *, trim(replace(replace(content, '```json', ''), '```', ''), {WHITESPACE_SQL}) AS text FROM ({REPLY_TEXTS})
), parsed AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM unfenced
), checked AS (
    SELECT reply_id, ingest_ts, report_day,
           CASE WHEN json_type(doc) = 'OBJECT'
                 AND coalesce(json_type(doc, '$.news_summary'), 'NULL') IN ('NULL', 'ARRAY')
                 AND coalesce(json_type(doc, '$.market_summary'), 'NULL') IN ('NULL', 'VARCHAR')
                 AND coalesce(json_type(doc, '$.stocks'), 'NULL') IN ('NULL', 'ARRAY')
                 AND list_has_all(['VARCHAR'], json_type(doc, '$.news_summary[*]'))
                 AND list_has_all(['OBJECT'], json_type(doc, '$.stocks[*]')) THEN doc END AS analysis
    FROM parsed
)
SELECT reply_id, ingest_ts, report_day, if(analysis IS NULL, 'error', 'ok') AS status,
       coalesce(json_extract_string(analysis, '$.news_summary[*]'), []) AS news_summary,
       if(analysis IS NULL, 'AI 接口异常', coalesce(analysis ->> 'market_summary', '暂无')) AS market_summary,
       coalesce(json_extract(analysis, '$.stocks[*]'), []) AS stocks
FROM checked
"""

PARSE_MODEL_REPLIES = f"""
SELECT reply_id, report_day, status, news_summary, market_summary, len(stocks)::INT AS verdict_count FROM ({_ANALYSES})
"""

STOCK_VERDICTS = f"""
SELECT reply_id, pos, report_day, ingest_ts, stock ->> 'name' AS name, stock ->> 'code' AS code,
       coalesce(stock ->> 'sentiment', 'neutral') AS raw_sentiment,
       if(raw_sentiment IN ('bullish', 'bearish'), raw_sentiment, 'neutral') AS sentiment,
       CASE raw_sentiment WHEN 'bullish' THEN 'red' WHEN 'bearish' THEN 'green' ELSE 'grey' END AS colour,
       stock ->> 'tag' AS tag, stock ->> 'reason' AS reason
FROM (SELECT *, unnest(stocks) AS stock, generate_subscripts(stocks, 1)::INT AS pos FROM ({_ANALYSES}))
"""

NEWS_FOCUS_ITEMS = f"""
SELECT *, length(focus_text)::INT AS char_count FROM (
    SELECT reply_id, generate_subscripts(news_summary, 1)::INT AS pos, report_day, unnest(news_summary) AS focus_text
    FROM ({_ANALYSES})
)
"""

VERDICT_CODE_CHECK = f"""
WITH compared AS (
    SELECT v.reply_id, v.pos, v.report_day, v.name, v.code,
           bool_or(b.code = v.code AND b.name = v.name) AS both_known, bool_or(b.code = v.code) AS code_known,
           list(b.code) FILTER (b.name = v.name AND b.name <> '未知股票') AS namesakes
    FROM ({STOCK_VERDICTS}) v LEFT JOIN ({COMMENT_BLOCKS}) b ON b.day + 1 = v.report_day GROUP BY ALL
)
SELECT reply_id, pos, report_day, name, code,
       CASE WHEN both_known THEN 'confirmed' WHEN len(namesakes) = 1 THEN 'repaired'
            WHEN code_known THEN 'code_only' ELSE 'unknown' END AS outcome,
       CASE outcome WHEN 'repaired' THEN namesakes[1] WHEN 'unknown' THEN NULL ELSE code END AS checked_code
FROM compared
"""

REPLY_RULE_CHECK = f"""
SELECT report_day, count(*) AS replies, count(*) FILTER (status = 'error') AS errors,
       count(*) FILTER (status = 'ok' AND len(news_summary) <> 5) AS wrong_focus_count,
       sum(len([t FOR t IN news_summary IF length(t) NOT BETWEEN 50 AND 100]))::BIGINT AS wrong_focus_length,
       count(*) FILTER (length(market_summary) > 100) AS long_summaries, sum(len(stocks))::BIGINT AS verdicts,
       sum(len([s FOR s IN stocks IF coalesce(s ->> 'sentiment', '') NOT IN ('bullish', 'bearish', 'neutral')]))::BIGINT
           AS bad_sentiments,
       sum(len([s FOR s IN stocks IF coalesce(s ->> 'tag', '') NOT IN ('乐观', '悲观', '分歧')]))::BIGINT AS bad_tags,
       sum(len([s FOR s IN stocks IF length(s ->> 'reason') > 50]))::BIGINT AS long_reasons,
       sum(len([s FOR s IN stocks
                IF list_count([s ->> 'name', s ->> 'code', s ->> 'tag', s ->> 'reason']) < 4]))::BIGINT AS incomplete
FROM ({_ANALYSES}) GROUP BY report_day
"""

UPSERT_STOCK_SENTIMENT = f"""
SELECT report_day, code, reply_id, name, sentiment,
       CASE sentiment WHEN 'bullish' THEN 1 WHEN 'bearish' THEN -1 ELSE 0 END AS score, tag, reason
FROM ({STOCK_VERDICTS}) WHERE regexp_full_match(code, '[0-9]{{6}}')
QUALIFY row_number() OVER (PARTITION BY report_day, code ORDER BY ingest_ts DESC, reply_id DESC, pos) = 1
"""

_SENTIMENT_AT_OPEN = UPSERT_STOCK_SENTIMENT.replace(
    "QUALIFY", "AND ingest_ts < report_day + TIME '09:30:00' QUALIFY"
)

VERDICT_TIMELINE = f"""
WITH verdicts AS (SELECT * FROM ({STOCK_VERDICTS}) WHERE regexp_full_match(code, '[0-9]{{6}}'))
SELECT code, ingest_ts AS known_from, lead(ingest_ts) OVER (PARTITION BY code ORDER BY ingest_ts) AS known_until,
       report_day, reply_id, sentiment
FROM verdicts v WHERE NOT EXISTS (
    FROM verdicts o WHERE o.code = v.code AND o.ingest_ts <= v.ingest_ts
     AND (o.report_day, o.ingest_ts, o.reply_id, -o.pos) > (v.report_day, v.ingest_ts, v.reply_id, -v.pos)
)
"""

VERDICT_AGREEMENT = f"""
WITH opinions AS (
    SELECT report_day, code, reply_id, arg_min(sentiment, pos) AS sentiment
    FROM ({STOCK_VERDICTS}) WHERE regexp_full_match(code, '[0-9]{{6}}') GROUP BY report_day, code, reply_id
    QUALIFY count(*) OVER (PARTITION BY report_day, code) > 1
), per_stock AS (
    SELECT report_day, count(DISTINCT a.reply_id) AS votes, avg((a.sentiment = b.sentiment)::INT) AS alike
    FROM opinions a JOIN opinions b USING (report_day, code) WHERE a.reply_id <> b.reply_id GROUP BY report_day, code
), per_day AS (
    SELECT report_day, avg((a.sentiment = b.sentiment)::INT) AS chance
    FROM opinions a JOIN opinions b USING (report_day) GROUP BY report_day
)
SELECT report_day, count(*) AS stocks, sum(votes)::BIGINT AS verdicts, avg(alike) AS agreement,
       (agreement - chance) / nullif(1 - chance, 0) AS kappa
FROM per_stock JOIN per_day USING (report_day) GROUP BY report_day, chance
"""

HOT_STOCK_COVERAGE = f"""
SELECT day, count(DISTINCT h.code) AS hot_stocks, count(DISTINCT t.code) AS crawled,
       count(DISTINCT t.code) FILTER (title IS NOT NULL) AS titled, count(DISTINCT s.code) AS judged
FROM (SELECT DISTINCT ingest_ts::DATE AS day, code FROM rank_history WHERE rk <= 10) h
LEFT JOIN forum_titles t ON t.code = h.code AND t.ingest_ts::DATE = day
LEFT JOIN ({UPSERT_STOCK_SENTIMENT}) s ON s.code = h.code AND s.report_day = day + 1
GROUP BY day
"""

MARKET_SENTIMENT_INDEX = f"""
SELECT report_day, count(*) FILTER (score = 1) AS bullish, count(*) FILTER (score = -1) AS bearish,
       count(*) FILTER (score = 0) AS neutral, avg(score) AS net_sentiment,
       sum(sum(score)) OVER recent / sum(count(*)) OVER recent AS net_7d
FROM ({UPSERT_STOCK_SENTIMENT}) GROUP BY report_day
WINDOW recent AS (ORDER BY report_day RANGE INTERVAL 6 DAY PRECEDING)
"""

SENTIMENT_FLIPS = f"""
WITH marked AS (
    SELECT code, report_day, sentiment,
           row_number() OVER (PARTITION BY code ORDER BY report_day)
           - row_number() OVER (PARTITION BY code, sentiment ORDER BY report_day) AS run
    FROM ({UPSERT_STOCK_SENTIMENT})
)
SELECT code, lead(min(report_day)) OVER runs AS report_day, max(report_day) AS previous_day,
       sentiment AS old_sentiment, lead(sentiment) OVER runs AS new_sentiment, count(*)::INT AS run_length,
       'neutral' NOT IN (sentiment, lead(sentiment) OVER runs) AS reversal
FROM marked GROUP BY code, sentiment, run
WINDOW runs AS (PARTITION BY code ORDER BY min(report_day))
QUALIFY new_sentiment IS NOT NULL
"""

DECAYED_SENTIMENT_FACTOR = f"""
WITH scores AS ({UPSERT_STOCK_SENTIMENT}), factors AS (
    SELECT s.report_day, s.code, count(*) AS verdicts,
           weighted_avg(e.score, pow(0.5, (s.report_day - e.report_day) / 3)) AS factor
    FROM scores s JOIN scores e ON e.code = s.code AND e.report_day <= s.report_day GROUP BY s.report_day, s.code
)
SELECT *, CASE WHEN stddev_samp(factor) OVER market >= 1e-6
               THEN (factor - avg(factor) OVER market) / stddev_samp(factor) OVER market END AS z_score
FROM factors WINDOW market AS (PARTITION BY report_day)
"""

SENTIMENT_FACTOR_IC = f"""
WITH outcomes AS (SELECT *, dense_rank() OVER (ORDER BY trade_day) AS number FROM ({DAILY_STOCK_RETURNS}))
SELECT report_day, (r.number - d.number)::INT AS horizon, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND min(score) < max(score) AND max(day_return) - min(day_return) >= 1e-12
            THEN corr(score, day_return) END AS ic,
       avg(day_return) FILTER (score = 1) - avg(day_return) FILTER (score = -1) AS spread
FROM ({UPSERT_STOCK_SENTIMENT}) s
JOIN (SELECT DISTINCT trade_day, number FROM outcomes) d ON d.trade_day = s.report_day
JOIN outcomes r ON r.code = s.code AND r.number - d.number IN (0, 1, 5)
GROUP BY report_day, horizon
"""

RETURNS_BY_MARKET_STATE = f"""
WITH outcomes AS ({DAILY_STOCK_RETURNS}), market AS (
    SELECT trade_day, avg(day_return) AS market_return,
           sum(avg(day_return)) OVER (ORDER BY trade_day ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS trend
    FROM outcomes GROUP BY trade_day QUALIFY row_number() OVER (ORDER BY trade_day) > 5
)
SELECT if(trend > 0, 'up', 'down') AS state, sentiment, count(*) AS observations,
       avg(day_return - market_return) AS mean_excess, stddev_samp(day_return - market_return) AS sd_excess
FROM outcomes r JOIN market USING (trade_day)
JOIN ({UPSERT_STOCK_SENTIMENT}) s ON s.code = r.code AND s.report_day = r.trade_day
GROUP BY state, sentiment
"""

_EXCESS_RETURNS = f"""
SELECT code, trade_day, dense_rank() OVER (ORDER BY trade_day) AS number,
       day_return - avg(day_return) OVER (PARTITION BY trade_day) AS excess
FROM ({DAILY_STOCK_RETURNS})
"""

_EXCESS_RETURN_AGGREGATES = "count(*) AS observations, avg(excess) AS mean_excess, stddev_samp(excess) AS sd_excess"

FACTOR_PORTFOLIO_RETURNS = f"""
WITH held AS (
    SELECT trade_day, r.code, round(factor, 9) AS factor, excess
    FROM ({DECAYED_SENTIMENT_FACTOR.replace(UPSERT_STOCK_SENTIMENT, _SENTIMENT_AT_OPEN)}) f
    JOIN ({_EXCESS_RETURNS}) r ON r.code = f.code AND trade_day = report_day
), placed AS (
    SELECT a.excess, sum(sign(a.factor - b.factor) + 1) * 5 // (2 * count(*)) + 1 AS portfolio
    FROM held a JOIN held b USING (trade_day) GROUP BY trade_day, a.code, a.excess
)
SELECT portfolio::INT AS portfolio, {_EXCESS_RETURN_AGGREGATES} FROM placed GROUP BY ALL
"""

HOT_ENTRY_RETURNS = f"""
WITH outcomes AS ({_EXCESS_RETURNS}), calendar AS (SELECT DISTINCT trade_day, number FROM outcomes), entries AS (
    SELECT code, min(number) AS number FROM ({HOT_LIST_STREAKS}) s JOIN calendar ON trade_day >= first_day
    WHERE first_day >= (SELECT min(trade_day) FROM calendar)
      AND first_day > (SELECT min(ingest_ts)::DATE FROM rank_history)
    GROUP BY code, first_day
)
SELECT (r.number - e.number)::INT AS lag, {_EXCESS_RETURN_AGGREGATES}
FROM entries e JOIN outcomes r ON r.code = e.code AND abs(r.number - e.number) <= 5 GROUP BY ALL
"""

SENTIMENT_FACTOR_PANEL = f"""
SELECT report_day, code, coalesce(snapshots, 0) AS snapshots, best_rank, coalesce(titles, 0) AS titles,
       coalesce(fresh_titles, 0) AS fresh_titles, coalesce(mentions, 0) AS mentions, score, day_return
FROM (SELECT report_day, code, score FROM ({UPSERT_STOCK_SENTIMENT})) s
FULL JOIN (SELECT day + 1 AS report_day, code, snapshots, best_rank FROM ({STOCK_ATTENTION_DAILY})) a
     USING (report_day, code)
FULL JOIN (SELECT day + 1 AS report_day, code, titles, fresh_titles FROM ({FORUM_FRESH_TITLES})) f
     USING (report_day, code)
FULL JOIN (SELECT day + 1 AS report_day, code, count(*) AS mentions FROM ({NEWS_STOCK_MENTIONS}) GROUP BY ALL) m
     USING (report_day, code)
LEFT JOIN (SELECT trade_day AS report_day, code, day_return FROM ({DAILY_STOCK_RETURNS})) r USING (report_day, code)
"""

THEME_ATTENTION_JOB = f"""
WITH hits AS ({NEWS_KEYWORD_HITS}), named AS (
    SELECT h.day, target, code FROM hits h JOIN ({NEWS_STOCK_MENTIONS}) USING (item_id)
), baskets AS (
    SELECT DISTINCT t.*, code FROM (SELECT day, target, count(*) AS hits FROM hits GROUP BY ALL) t
    LEFT JOIN named n ON n.target = t.target AND n.day BETWEEN t.day - 6 AND t.day
)
SELECT b.day, target, hits, coalesce(list(b.code ORDER BY b.code) FILTER (b.code IS NOT NULL), []) AS codes,
       count(presence) AS ranked, coalesce(sum(presence), 0) AS attention, count(score) AS judged,
       avg(score) AS net_sentiment
FROM baskets b LEFT JOIN ({STOCK_ATTENTION_DAILY}) a ON a.day = b.day AND a.code = b.code
LEFT JOIN ({UPSERT_STOCK_SENTIMENT}) s ON s.report_day = b.day + 1 AND s.code = b.code
GROUP BY b.day, target, hits
"""

FACTOR_EXPOSURES = f"""
SELECT report_day, score AS sentiment, coalesce(presence, 0) AS attention, ln(1 + coalesce(mentions, 0)) AS news,
       day_return
FROM ({_SENTIMENT_AT_OPEN}) s JOIN ({DAILY_STOCK_RETURNS}) r ON r.code = s.code AND trade_day = report_day
LEFT JOIN ({STOCK_ATTENTION_DAILY}) a ON a.code = s.code AND a.day = report_day - 1
LEFT JOIN (SELECT day, code, count(*) AS mentions FROM ({NEWS_STOCK_MENTIONS}) GROUP BY ALL) m
       ON m.code = s.code AND m.day = report_day - 1
"""

CAPITAL_FLOW_JOB = f"""
WITH flows AS (
    SELECT day, code, count(*) AS readings, last(heat ORDER BY ingest_ts, row_id) AS flow
    FROM ({RANK_ROWS}) WHERE heat <> 0 AND isfinite(heat) GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY day)
              - row_number() OVER (PARTITION BY code, sign(flow) ORDER BY day) AS run
    FROM flows
)
SELECT day, runs.code, readings, flow, flow / sum(abs(flow)) OVER (PARTITION BY day) AS flow_share,
       row_number() OVER (PARTITION BY runs.code, sign(flow), run ORDER BY day)::INT AS run_days,
       score, nullif(score, 0) * sign(flow) < 0 AS divergent
FROM runs LEFT JOIN ({UPSERT_STOCK_SENTIMENT}) s ON s.code = runs.code AND s.report_day = day + 1
"""

FORECAST_TARGETS = f"""
WITH outcomes AS ({_EXCESS_RETURNS}), watched AS (
    SELECT ingest_ts::DATE + 1 AS trade_day, code FROM rank_history
    UNION SELECT ingest_ts::DATE + 1, code FROM forum_titles
)
SELECT trade_day AS report_day, code, excess AS excess_return FROM watched LEFT JOIN outcomes USING (trade_day, code)
WHERE trade_day IN (SELECT trade_day FROM outcomes)
"""

"""DuckDB SQL fragments shared by multiple query modules."""

from tickertide.functions.text import WHITE_SPACE

WHITESPACE_SQL = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)

MARKET_PREFIX_SQL = """CASE WHEN left({code}, 1) = '6' THEN 'sh' WHEN left({code}, 1) IN ('0', '3') THEN 'sz'
                 WHEN left({code}, 1) IN ('4', '8') THEN 'bj' END"""

RANK_ROWS = "SELECT DISTINCT *, ingest_ts::DATE AS day FROM rank_history"

TITLE_ROWS = "SELECT DISTINCT *, ingest_ts::DATE AS day FROM forum_titles WHERE title IS NOT NULL"

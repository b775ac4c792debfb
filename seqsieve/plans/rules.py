"""Comparisons of the three containment rules on lines, orders, clickstreams and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqsieve.operators.audits import compare_rules, false_matches, marker_collisions
from seqsieve.operators.rules import flag_by_every_rule
from seqsieve.plans import sql
from seqsieve.sources.tables import Tables, repartition_input
from seqsieve.sources.workloads import (
    click_sequences,
    create_pattern_table,
    order_sequences,
    tokenize_words,
)

CLICK_PATHS = [
    "view,click,purchase",
    "error,error,error",
    "signup,purchase",
    "signup,view,click,purchase",
]

_RULES = f"{sql.SUBSTRINGS}, {sql.COCOUNTS}, {sql.RUNS}"
_FLAGS = f"""seq_id IN (SELECT seq_id FROM substrings) AS by_substring,
       {sql.IS_MATCHED} AS by_transition, seq_id IN (SELECT seq_id FROM held) AS by_run"""


def rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each watchlist pattern's matches by rule, and false positives against exact runs."""
    tables = Tables(spark, data_dir)
    return compare_rules(tables.sequences(), tables.watch_patterns())


RULE_COMPARISON_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH}, {_RULES},
reports AS (
    SELECT pattern_id, 'substring' AS kind FROM substrings
    UNION ALL SELECT pattern_id, 'transition' FROM matches
    UNION ALL SELECT pattern_id, 'run' FROM held
    UNION ALL SELECT pattern_id, 'only substring'
    FROM substrings ANTI JOIN held USING (seq_id, pattern_id)
    UNION ALL SELECT pattern_id, 'only transition'
    FROM matches ANTI JOIN held USING (seq_id, pattern_id))
SELECT pattern_id,
       count(*) FILTER (kind = 'substring') AS by_substring,
       count(*) FILTER (kind = 'transition') AS by_transition,
       count(*) FILTER (kind = 'run') AS by_run,
       count(*) FILTER (kind = 'only substring') AS substring_extra,
       count(*) FILTER (kind = 'only transition') AS transition_extra
FROM b LEFT JOIN reports USING (pattern_id) GROUP BY ALL"""


def marker_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (sequence, watchlist pattern) pairs whose cocount is inflated by a literal NA token."""
    tables = Tables(spark, data_dir)
    return marker_collisions(tables.sequences(), tables.watch_patterns())


_CLEAN_COCOUNTS = sql.COCOUNTS.replace("'NA'", "','")

MARKER_COLLISION_AUDIT_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH},
usual AS (WITH {sql.COCOUNTS} SELECT * FROM cocounts),
clean AS (WITH {_CLEAN_COCOUNTS} SELECT * FROM cocounts)
SELECT seq_id, pattern_id, usual.cocount, coalesce(clean.cocount, 0) AS clean_cocount,
       usual.matched, coalesce(clean.matched, false) AS clean_matched
FROM usual LEFT JOIN clean USING (seq_id, pattern_id)
WHERE usual.cocount IS DISTINCT FROM clean.cocount"""


def false_match_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cause of each watchlist transition match that is not an exact token run."""
    tables = Tables(spark, data_dir)
    return false_matches(tables.sequences(), tables.watch_patterns())


FALSE_MATCH_REASONS_SQL = f"""
WITH {sql.SEQUENCES}, {sql.WATCH}, {sql.RUNS},
usual AS (WITH {sql.COCOUNTS} SELECT * FROM cocounts WHERE matched),
clean AS (WITH {_CLEAN_COCOUNTS} SELECT seq_id, pattern_id, true AS stays FROM matches),
met AS (
    WITH {_CLEAN_COCOUNTS}
    SELECT seq_id, pattern_id, from_token, to_token,
           least(count(DISTINCT a_postings.pos), count(DISTINCT b_postings.pos)) AS topics
    FROM a_postings JOIN b_postings USING (from_token, to_token) GROUP BY ALL),
explained AS (
    SELECT seq_id, pattern_id, stays,
           (greatest(1, pattern_len - 1) - coalesce(sum(topics), 0))::BIGINT AS missing
    FROM (FROM usual ANTI JOIN held USING (seq_id, pattern_id))
    LEFT JOIN clean USING (seq_id, pattern_id) LEFT JOIN met USING (seq_id, pattern_id)
    GROUP BY seq_id, pattern_id, stays, pattern_len)
SELECT seq_id, pattern_id,
       CASE WHEN stays IS NULL THEN 'marker' WHEN missing > 0 THEN 'repeats' ELSE 'scattered' END
           AS reason,
       missing
FROM explained"""


def order_quantity_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order's line item quantities against the watchlist under all three rules."""
    tables = Tables(spark, data_dir)
    orders = order_sequences(tables.read("lineitem"))
    flagged = flag_by_every_rule(orders, tables.watch_patterns())
    return flagged.drop("tokens").withColumnRenamed("seq_id", "l_orderkey")


ORDER_QUANTITY_MATCH_SQL = f"""
WITH quantities AS (
    SELECT *, try_cast(trunc(l_quantity) AS BIGINT)::VARCHAR AS token FROM lineitem),
a AS (
    SELECT l_orderkey AS seq_id,
           list(token ORDER BY l_linenumber NULLS LAST, l_quantity) AS tokens,
           string_agg(token, ',' ORDER BY l_linenumber NULLS LAST, l_quantity) AS line
    FROM quantities WHERE token IS NOT NULL GROUP BY ALL),
{sql.WATCH}, {_RULES}
SELECT seq_id AS l_orderkey, line, {_FLAGS} FROM a"""


def daily_click_path_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each user's daily event sequence against ``CLICK_PATHS`` under all three rules."""
    daily_sequences = click_sequences(Tables(spark, data_dir).read("events"))
    flagged = flag_by_every_rule(
        daily_sequences, create_pattern_table(spark, CLICK_PATHS)
    )
    return flagged.select("seq_id.*", "line", "by_substring", "by_transition", "by_run")


_CLICK_PATTERNS = sql.tokenized_cte(
    "b",
    f"(SELECT unnest({CLICK_PATHS}) AS line, unnest(range({len(CLICK_PATHS)})) AS pattern_id)",
)

DAILY_CLICK_PATH_MATCH_SQL = f"""
WITH a AS (
    SELECT user_id || '/' || ts::DATE AS seq_id, user_id, ts::DATE AS event_date,
           list(event_type ORDER BY ts, event_id, event_type) AS tokens,
           string_agg(event_type, ',' ORDER BY ts, event_id, event_type) AS line
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
    GROUP BY ALL),
{_CLICK_PATTERNS}, {_RULES}
SELECT user_id, event_date, line, {_FLAGS} FROM a"""


def document_passage_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match word-tokenized documents against the benchmark passages under all three rules."""
    tables = Tables(spark, data_dir)
    documents = tokenize_words(
        repartition_input(tables.read("documents"), "doc_id"), "doc_id", "seq_id"
    )
    passages = tokenize_words(tables.read("benchmark"), "item_id", "pattern_id")
    flagged = flag_by_every_rule(documents, passages)
    return flagged.drop("line", "tokens").withColumnRenamed("seq_id", "doc_id")


DOCUMENT_PASSAGE_MATCH_SQL = f"""
WITH a AS (SELECT doc_id AS seq_id, text AS line, string_split(text, ' ') AS tokens FROM documents),
b AS (SELECT item_id AS pattern_id, text AS line, string_split(text, ' ') AS tokens FROM benchmark),
{sql.SUBSTRINGS}, {sql.COCOUNTS},
held AS (
    SELECT seq_id FROM substrings JOIN a USING (seq_id) JOIN b USING (pattern_id)
    WHERE contains(' ' || a.line || ' ', ' ' || b.line || ' '))
SELECT seq_id AS doc_id, {_FLAGS} FROM a"""

"""Common table expressions (CTEs) shared by the DuckDB queries.

Throughout, ``a`` is the sequences and ``b`` is the patterns. Both have a ``tokens`` column.
"""


def tokenized_cte(name: str, source: str) -> str:
    """Build a CTE called ``name`` that splits the ``line`` column of ``source`` into ``tokens``."""
    return f"""{name} AS (
    SELECT *, CASE WHEN line = '' THEN ['']
                   WHEN rtrim(line, ',') <> '' THEN string_split(rtrim(line, ','), ',')
                   ELSE []::VARCHAR[] END AS tokens
    FROM {source})"""


def edited_subquery(table: str, edits_table: str, key: str) -> str:
    """Build a subquery for ``key, line, edit_id`` of ``table`` after applying ``edits_table``."""
    return f"""(
    SELECT {key}, line, edit_id FROM (
        SELECT {key}, line, edit_id, edited_at, edit_kind FROM {edits_table}
        WHERE {key} IS NOT NULL AND edit_kind IN ('put', 'delete')
        UNION ALL SELECT {key}, line, NULL, NULL, 'put' FROM {table})
    QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
        AND edit_kind = 'put')"""


SEQUENCES = tokenized_cte("a", "seq_lines")
PROBES = tokenized_cte("a", "(SELECT probe_id AS seq_id, line FROM probe_lines)")
WATCH = tokenized_cte("b", "watch_patterns")
BULK = tokenized_cte("b", "bulk_patterns")

TOKENS = """a_tokens AS (
    SELECT seq_id, unnest(range(len(tokens)))::INT AS pos, unnest(tokens) AS token FROM a)"""

PATTERN_TOKENS = """b_tokens AS (
    SELECT pattern_id, unnest(range(len(tokens)))::INT AS step, unnest(tokens) AS token,
           len(tokens)::INT AS pattern_len
    FROM b)"""

TRANSITIONS = """a_transitions AS (
    SELECT seq_id, unnest(range(len(tokens) - 1))::INT AS pos,
           unnest(tokens[1:len(tokens) - 1]) AS from_token, unnest(tokens[2:]) AS to_token
    FROM a WHERE len(tokens) > 1)"""

SEQUENCE_POSTINGS = f"""{TRANSITIONS},
a_postings AS (
    SELECT * FROM a_transitions
    UNION ALL
    SELECT seq_id, (len(tokens) - 1 + unnest(range(len(tokens))))::INT, unnest(tokens), 'NA'
    FROM a)"""

PATTERN_POSTINGS = """b_postings AS (
    SELECT pattern_id, unnest(range(len(tokens) - 1))::INT AS pos,
           unnest(tokens[1:len(tokens) - 1]) AS from_token, unnest(tokens[2:]) AS to_token,
           len(tokens)::INT AS pattern_len
    FROM b WHERE len(tokens) > 1
    UNION ALL SELECT pattern_id, 0, tokens[1], 'NA', 1 FROM b WHERE len(tokens) = 1)"""

COCOUNTS = f"""{SEQUENCE_POSTINGS}, {PATTERN_POSTINGS},
cocounts AS (
    SELECT seq_id, pattern_id, count(*) AS cocount, pattern_len,
           count(*) >= greatest(1, pattern_len - 1) AS matched
    FROM a_postings JOIN b_postings USING (from_token, to_token)
    GROUP BY seq_id, pattern_id, pattern_len),
matches AS (SELECT seq_id, pattern_id FROM cocounts WHERE matched)"""

IS_MATCHED = "seq_id IN (SELECT seq_id FROM matches)"

RUNS = f"""{TOKENS}, {PATTERN_TOKENS},
runs AS (
    SELECT seq_id, pattern_id, pos - step AS start_pos, pattern_len
    FROM a_tokens JOIN b_tokens USING (token)
    GROUP BY ALL HAVING count(*) = pattern_len),
held AS (SELECT DISTINCT seq_id, pattern_id FROM runs)"""

SUBSTRINGS = """substrings AS (
    SELECT seq_id, pattern_id, (strpos(a.line, b.line) - 1)::INT AS first_offset
    FROM a JOIN b ON contains(a.line, b.line))"""

FILE_LINES = r"""pieces AS (
    SELECT folder, file_name,
           regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n|\n|\r') AS parts
    FROM line_files),
file_lines AS (
    SELECT * FROM (
        SELECT folder, file_name, unnest(range(len(parts))) AS line_no, unnest(parts) AS line,
               len(parts) - 1 AS last_no
        FROM pieces)
    WHERE line_no < last_no OR line <> '')"""

EVENTS = """trail_events AS (
    SELECT DISTINCT * FROM token_events
    WHERE trail_id IS NOT NULL AND token IS NOT NULL AND logged_at IS NOT NULL)"""

ON_TIME = "arrived_at <= logged_at + INTERVAL 1 HOUR"


def matches_as_of_cte(edit_time_col: str, seq_time_col: str) -> str:
    """Build the ``held_then`` CTE of each sequence's point-in-time bulk pattern matches
    (``listed_id``), applying only edits with ``edit_time_col`` at or before ``seq_time_col``.
    """
    return f"""{SEQUENCES},
versions AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY edited_at NULLS FIRST, edit_id, listed_id) AS pattern_id, *
    FROM (
        SELECT DISTINCT pattern_id AS listed_id, CASE WHEN edit_kind = 'put' THEN line END AS line,
               edited_at, edit_id, {edit_time_col} AS since
        FROM pattern_edits WHERE pattern_id IS NOT NULL AND edit_kind IN ('put', 'delete')
        UNION ALL SELECT pattern_id, line, NULL, NULL, NULL FROM bulk_patterns)),
{tokenized_cte("b", "versions")}, {RUNS},
held_then AS (
    SELECT seq_id, listed_id FROM held JOIN a USING (seq_id) JOIN b USING (pattern_id)
    WHERE (since IS NULL OR since <= a.{seq_time_col}) AND NOT EXISTS (
        SELECT 1 FROM versions v
        WHERE v.listed_id = b.listed_id AND v.pattern_id > b.pattern_id
              AND v.since <= a.{seq_time_col}))"""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from seqsieve.functions.arrays import reverse_slice_before, integers, window
from seqsieve.functions.issues import line_issues
from seqsieve.functions.numbers import (
    epoch_micros,
    floor_div,
    hash_fraction,
    hour_start,
    to_micros,
)
from seqsieve.functions.tokens import file_lines, tokenize, words
from seqsieve.functions.topics import (
    parse_topic_text,
    pattern_topics,
    sequence_topics,
    topic_text,
)
from tests.support import create_df


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column_fn, values, data_type="string"):
        df = create_df(spark, [(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate_column


def test_tokenize_drops_only_trailing_empty_tokens(evaluate):
    expected = {
        "1,2": ["1", "2"],
        "5,9,,": ["5", "9"],
        ",5": ["", "5"],
        "1,,2": ["1", "", "2"],
        ' 5,05,"a,b"': [" 5", "05", '"a', 'b"'],
        "1,\n": ["1", "\n"],
        "": [""],
        ",,": [],
        None: [],
    }
    assert evaluate(tokenize, expected) == list(expected.values())


def test_words_preserves_empty_tokens(evaluate):
    assert evaluate(words, ["a  b,c ", "", None]) == [["a", "", "b,c", ""], [""], []]


def test_file_lines_follow_line_reader_rules(evaluate):
    expected = {
        "1,2\n\n3\r\n4\r5": ["1,2", "", "3", "4", "5"],
        "a\r\r\n": ["a", ""],
        "\n": [""],
        "": [],
        "\N{BYTE ORDER MARK}": [],
        "\N{BYTE ORDER MARK}\N{BYTE ORDER MARK}a": ["\N{BYTE ORDER MARK}a"],
        "a\N{LINE SEPARATOR}b\n": ["a\N{LINE SEPARATOR}b"],
    }
    assert evaluate(file_lines, expected) == list(expected.values())


def test_sequence_topics_returns_transitions_then_singletons(evaluate):
    actual = evaluate(lambda line: sequence_topics(tokenize(line)), ["1,2,1", ","])
    assert actual == [
        [("1", "2"), ("2", "1"), ("1", "NA"), ("2", "NA"), ("1", "NA")],
        [],
    ]


def test_pattern_topics_returns_singleton_only_for_single_token_patterns(evaluate):
    actual = evaluate(lambda line: pattern_topics(tokenize(line)), ["1,2", "7", None])
    assert actual == [[("1", "2")], [("7", "NA")], []]


def test_topic_text_round_trips(spark):
    topics = [("", ""), ("1:", "2"), ("1", ":2"), ("a,b", "c"), ("𝟓", "é")]
    df = create_df(spark, topics, "a string, b string")
    assert (
        df.select(*parse_topic_text(topic_text(col("a"), col("b")))).collect() == topics
    )


def test_array_helpers_accept_any_bounds(evaluate):
    assert evaluate(lambda last: integers(1, last), [-1, 0, 2], "int") == [
        [],
        [],
        [1, 2],
    ]
    actual = evaluate(lambda size: window(lit([1, 2, 3]), 1, size), [-1, 1, 9], "int")
    assert actual == [[], [2], [2, 3]]
    actual = evaluate(
        lambda pos: reverse_slice_before(lit([1, 2, 3]), pos, lit(2)), [0, 1, 3], "int"
    )
    assert actual == [[], [1], [3, 2]]


def test_floor_div_is_exact_for_all_longs(evaluate):
    values = [-(2**63), -1_000_001, -1_000_000, -1, 0, 999_999, 2**63 - 1]
    actual = evaluate(lambda value: floor_div(value, 1_000_000), values, "bigint")
    assert actual == [value // 1_000_000 for value in values]


def test_timestamp_helpers_ignore_session_time_zone(evaluate, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59),
    ]
    expected_micros = [
        to_micros(timestamp - datetime(1970, 1, 1)) for timestamp in timestamps
    ]
    assert evaluate(epoch_micros, timestamps, "timestamp_ntz") == expected_micros
    assert evaluate(hour_start, timestamps[:1], "timestamp_ntz") == [
        datetime(2025, 3, 9, 2)
    ]
    assert to_micros(timedelta(seconds=1.5)) == 1_500_000


def test_hash_fraction_is_uniformly_distributed(evaluate):
    bucket_counts = Counter(
        int(4 * fraction) for fraction in evaluate(hash_fraction, range(4000), "bigint")
    )
    assert set(bucket_counts) == {0, 1, 2, 3}
    assert min(bucket_counts.values()) > 900


def test_line_issues(evaluate):
    expected = {
        "1,20,0": [],
        None: ["null"],
        "": ["empty"],
        ",,": ["trailing_comma"],
        ",,1,": ["trailing_comma", "empty_token"],
        "NA,007": ["marker", "leading_zero"],
        "NAN,07x,NA\n": [],
        "é,\t": ["white_space", "non_ascii"],
    }
    assert evaluate(line_issues, expected) == list(expected.values())

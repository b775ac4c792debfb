"""Test text file I/O: line numbering, result files, and end-to-end matching jobs."""

import gzip
from pathlib import Path

import pytest

from seqsieve import cli
from seqsieve.jobs import text_match
from seqsieve.operators.joins import BROADCAST_SETTING
from seqsieve.sources import text
from tests import brute_force
from tests.support import to_multiset, create_df

# Synthetic lines covering the characters that are hard to round-trip through TSV.
EDGE_CASE_LINES = [
    *[
        "",
        " ",
        " 1,2 ",
        "\t",
        "1\t2,3\t",
        '"',
        '""',
        '"1",2',
        '1,"2',
        "\\",
        '\\"',
        "2,3\\",
    ],
    *[
        "#1",
        "null",
        "\\N",
        "\x00",
        "é,𝟓",
        "1\N{LINE SEPARATOR}2",
        "\x85",
        "1,2,3",
        "1,2,3",
        "17",
    ],
]
PATTERNS = ["2,3", "7", "1,2,1", "2,3"]

JOBS = [
    (text_match.match_substrings, text.read_ordered_result, brute_force.by_substring),
    (text_match.match_few_patterns, text.read_result_folder, brute_force.by_transition),
    (
        text_match.match_few_sequences,
        text.read_ordered_result,
        brute_force.by_transition,
    ),
    (text_match.match_both_large, text.read_result_folder, brute_force.by_transition),
    (text_match.match_runs, text.read_result_folder, brute_force.by_run),
]


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_part_files(result_dir):
    return [part.read_bytes().decode() for part in sorted(result_dir.glob("*/part-*"))]


def test_lines_are_numbered_across_files_and_splits(
    spark, configure, any_size, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    line_counts = {
        "B": 300,
        "a b": 5000,
        "a+b": 0,
        "a-10": 1200,
        "a-2": 1,
        "z": 40,
        "{": 7,
    }
    offset = 0
    for name, num_lines in line_counts.items():
        write_lines(tmp_path / name, range(offset, offset + num_lines))
        offset += num_lines
    numbered_df = text.read_numbered_lines(spark, str(tmp_path))
    assert to_multiset(numbered_df) == to_multiset(
        (line_no, str(line_no)) for line_no in range(offset)
    )


def test_reads_mixed_line_endings_gzip_and_invalid_utf8(spark, tmp_path):
    # The 0xFF byte is intentionally invalid UTF-8.
    (tmp_path / "a.txt").write_bytes(b"\xef\xbb\xbf1,2\n\n3\r\n4\r5")
    (tmp_path / "b.gz").write_bytes(gzip.compress(b"6\xff\n"))
    lines = ["1,2", "", "3", "4", "5", "6\N{REPLACEMENT CHARACTER}"]
    assert to_multiset(text.read_numbered_lines(spark, str(tmp_path))) == to_multiset(
        enumerate(lines)
    )
    assert to_multiset(text.read_text_lines(spark, str(tmp_path))) == to_multiset(
        (line,) for line in lines
    )


@pytest.mark.parametrize(("job", "read_result", "rule"), JOBS)
def test_job_preserves_all_lines_and_supersedes_previous_runs(
    spark, tmp_path, job, read_result, rule
):
    write_lines(tmp_path / "a" / "1.txt", EDGE_CASE_LINES[:9])
    write_lines(tmp_path / "a" / "2.txt", EDGE_CASE_LINES[9:])
    for stale_file in (
        "0-snapshot-done/part-0",
        "0-snapshot-done/_SUCCESS",
        "1-snapshot-half/part-0",
    ):
        write_lines(tmp_path / "c" / f"000000000{stale_file}", ["99\tleft over\ttrue"])
    result_path = str(tmp_path / "c")
    run_dir = job(
        spark, str(tmp_path / "a"), write_lines(tmp_path / "b", PATTERNS), result_path
    )
    assert to_multiset(read_result(spark, result_path)) == to_multiset(
        (line_no, line, any(rule(line, pattern) for pattern in PATTERNS))
        for line_no, line in enumerate(EDGE_CASE_LINES)
    )
    assert spark.read.text(run_dir).count() == len(EDGE_CASE_LINES)


def test_csv_reader_reads_latest_run_and_fails_across_runs(spark, tmp_path):
    input_path = write_lines(tmp_path / "a", ["1", "2"])
    result_path = str(tmp_path / "c")
    for pattern in "12":
        patterns_path = write_lines(tmp_path / "b", [pattern])
        run_dir = text_match.match_few_patterns(
            spark, input_path, patterns_path, result_path
        )
    reader = spark.read.schema(text.RESULT_SCHEMA).option("sep", "\t")
    assert to_multiset(reader.csv(run_dir)) == to_multiset(
        [(0, "1", False), (1, "2", True)]
    )
    for all_runs_path in (result_path, f"{result_path}/*"):
        with pytest.raises(Exception, match=text.READ_GUARD):
            reader.csv(all_runs_path).collect()


def test_direct_output_uses_result_path_and_is_never_overwritten(spark, tmp_path):
    input_path = write_lines(tmp_path / "a", ["1"])
    result_path = str(tmp_path / "c")
    assert (
        text_match.match_runs(spark, input_path, input_path, result_path, direct=True)
        == result_path
    )
    for direct in (True, False):
        with pytest.raises(FileExistsError):
            text_match.match_runs(spark, input_path, input_path, result_path, direct)
    assert spark.read.text(result_path).collect() == [("0\t1\ttrue",)]


def test_quoted_output_preserves_nulls_and_line_breaks(spark, tmp_path):
    lines = [*EDGE_CASE_LINES, None, "a\nb", "\r", "a\r\n", '"\n"', "\n\n"]
    rows = [(line_no, line, True) for line_no, line in enumerate(lines)]
    text.write_result_folder(create_df(spark, rows, text.RESULT_SCHEMA), str(tmp_path))
    assert to_multiset(text.read_result_folder(spark, str(tmp_path))) == to_multiset(
        rows
    )


@pytest.mark.parametrize("line", [None, "a\nb", "a\r"])
def test_unquoted_output_rejects_nulls_and_line_breaks(spark, tmp_path, line):
    df = create_df(spark, [(7, line, True)], text.RESULT_SCHEMA)
    with pytest.raises(Exception, match="line 7 is null or holds a line break"):
        text.write_ordered_result(df, str(tmp_path))


def test_job_cleans_up_staged_input(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    input_path = write_lines(tmp_path / "a", "1")
    existing_dirs = set(checkpoint_dir.glob("rows-*"))
    text_match.match_substrings(spark, input_path, input_path, str(tmp_path / "c"))
    assert set(checkpoint_dir.glob("rows-*")) == existing_dirs


@pytest.mark.parametrize(("job", "read_result"), [case[:2] for case in JOBS[:3]])
def test_job_handles_empty_inputs(spark, tmp_path, job, read_result):
    empty_path = write_lines(tmp_path / "empty", [])
    single_line_path = write_lines(tmp_path / "one", ["1"])
    result_path = str(tmp_path / "c")
    job(spark, single_line_path, empty_path, result_path)
    assert read_result(spark, result_path).collect() == [(0, "1", False)]
    job(spark, empty_path, single_line_path, result_path)
    assert read_result(spark, result_path).collect() == []


def test_match_few_sequences_writes_single_ordered_unquoted_file(spark, tmp_path):
    sequences_path = write_lines(tmp_path / "a", ['"x"\t', "", "6,7"])
    patterns_path = write_lines(tmp_path / "b", ["7"])
    text_match.match_few_sequences(
        spark, sequences_path, patterns_path, str(tmp_path / "c")
    )
    assert read_part_files(tmp_path / "c") == [
        '0\t"x"\t\tfalse\n1\t\tfalse\n2\t6,7\ttrue\n'
    ]


@pytest.mark.parametrize("options", [{}, {"single_file": False}])
def test_output_is_split_only_when_single_file_is_disabled(
    spark, configure, tmp_path, options
):
    configure(
        {
            BROADCAST_SETTING: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    sequences_path = write_lines(tmp_path / "a", range(500))
    patterns_path = write_lines(tmp_path / "b", ["7"])
    text_match.match_few_sequences(
        spark, sequences_path, patterns_path, str(tmp_path / "c"), **options
    )
    parts = read_part_files(tmp_path / "c")
    assert (len(parts) > 1) == bool(options)
    assert "".join(parts) == "".join(
        f"{n}\t{n}\t{str(n == 7).lower()}\n" for n in range(500)
    )


def test_rejects_invalid_paths_before_writing(spark, tmp_path):
    input_path = write_lines(tmp_path / "in" / "part-0", ["1"])
    error_cases = [
        (FileNotFoundError, str(tmp_path / "missing"), str(tmp_path / "c")),
        (ValueError, input_path, ""),
        (ValueError, input_path, str(tmp_path / "in")),
        (ValueError, str(tmp_path / "in"), str(tmp_path / "in" / "c")),
    ]
    for expected_error, patterns_path, result_path in error_cases:
        with pytest.raises(expected_error):
            text_match.match_few_patterns(spark, input_path, patterns_path, result_path)
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["in", "part-0"]


def test_preserves_unrelated_files_in_result_path(spark, tmp_path):
    input_path = write_lines(tmp_path / "a", ["1"])
    result_path = tmp_path / "c"
    write_lines(result_path / "notes.txt", ["keep"])
    with pytest.raises(FileNotFoundError):
        text.read_result_folder(spark, str(result_path))
    text_match.match_few_patterns(spark, input_path, input_path, str(result_path))
    assert (result_path / "notes.txt").read_text() == "keep\n"
    assert text.read_result_folder(spark, str(result_path)).collect() == [
        (0, "1", True)
    ]


def test_command_line(spark, data_root, tmp_path, capsys):
    sequences_path = write_lines(tmp_path / "a", ["17"])
    patterns_path = write_lines(tmp_path / "b", ["7"])
    input_args = ["--sequences", sequences_path, "--patterns", patterns_path]
    cli.main(["substrings", *input_args, "--result", str(tmp_path / "c")])
    assert read_part_files(tmp_path / "c") == ["0\t17\ttrue\n"]

    data_dir = str(data_root / "sf0.001")
    lengths_path = str(tmp_path / "lengths")
    cli.main(["query", "pattern_lengths", "--data", data_dir, "--result", lengths_path])
    assert spark.read.parquet(lengths_path).columns == ["pattern_id", "pattern_len"]

    cli.main(["list"])
    assert "contiguous_match: Flag the sequences" in capsys.readouterr().out

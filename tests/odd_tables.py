"""Generate a small synthetic test dataset of edge-case rows."""

import random
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow.parquet as pq

from seqsieve.sources.tables import SCHEMAS
from tests.support import create_arrow_table

COMMON_TOKENS = ["1", "2", "3", "4", "5", "17"]
EDGE_CASE_TOKENS = [
    "NA",
    "NA",
    "",
    "*",
    " 1",
    "07",
    "é",
    "e\u0301",
    "𝟓",
    '"',
    "a\tb",
    "\\",
    "\uffff",
]
DEGENERATE_LINES = [
    None,
    "",
    ",",
    ",,",
    " ",
    "*",
    "*,*",
    "NA",
    "1,2,",
    ",1",
    "5,NA",
    "1\n2",
]
EXTREME_IDS = [-(2**63), -1_000_001, -1, 0, 999_999, 1_000_000, 2**53 + 1, 2**63 - 1]
# Dates around a daylight saving time (DST) transition and the models' training cutoff.
DAYS = [datetime(2025, 3, day) for day in (8, 9, 9, 15, 16, 23, 24, 24)]
DELAYS = [
    timedelta(seconds=s) for s in (0, 1, 1, 30, 900, 3600, 3601, 90_000, -60, -20_000)
]


class RandomRowGenerator:
    """Generate random rows from a small alphabet so duplicates, overlaps and ties are common."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def token(self):
        return self.random.choice(
            EDGE_CASE_TOKENS if self.random.random() < 0.15 else COMMON_TOKENS
        )

    def line(self, min_tokens=1, max_tokens=9):
        return ",".join(
            self.token() for _ in range(self.random.randint(min_tokens, max_tokens))
        )

    def lines(self, count):
        long_lines = [self.line(150, 150), self.line(40, 40), "1," * 45, "2,3," * 20]
        hot_key_lines = ["1,2,3"] * (count // 4)
        random_lines = [self.line() for _ in range(count)]
        return self.shuffled(
            DEGENERATE_LINES + long_lines + hot_key_lines + random_lines
        )

    def patterns(self, count, lines, degenerate):
        longest = max((line or "" for line in lines), key=len).split(",")
        slices = [
            ",".join(longest[start : start + n])
            for start, n in ((3, 8), (5, 35), (1, 140))
        ]
        near_miss = ",".join([*longest[7:20], "none", *longest[21:30]])
        generated = [self.line(1 if degenerate else 3, 5) for _ in range(count)]
        fixed = ["1,1,1", "2,3,2,3", "1,*,3", "*,2,*,*,4", "1," * 12, near_miss]
        return self.shuffled(
            generated + generated[:4] + slices + fixed + DEGENERATE_LINES * degenerate
        )

    def ids(self, count):
        return self.shuffled(
            [*EXTREME_IDS, *self.random.sample(range(1, 9999), count)]
        )[:count]

    def moment(self):
        minutes = self.random.choice([0, 0, 30, 59, 60, 61, 119, 120, 125, 150, 181])
        return self.random.choice(DAYS) + timedelta(minutes=minutes)

    def times(self):
        event_time = self.moment()
        return self.maybe(event_time), event_time + self.random.choice(DELAYS)

    def maybe(self, value):
        return None if self.random.random() < 0.06 else value

    def shuffled(self, values):
        return self.random.sample(values, len(values))

    def with_repeats(self, rows):
        return self.shuffled(rows + self.random.choices(rows, k=len(rows) // 10))

    def numbered(self, lines):
        return list(zip(self.ids(len(lines)), lines))

    def edits(self, rows, count):
        keys = [row[0] for row in rows[: count // 3]] + [-7, 123_456]
        operations = ["put"] * 6 + ["delete"] * 3 + ["PUT", None]
        edits = []
        for edit_id in self.ids(count):
            edit_time = self.moment()
            change = self.maybe(self.random.choice(keys)), self.random.choice(
                operations
            )
            arrival_time = edit_time + self.random.choice([*DELAYS, timedelta(days=9)])
            edits.append(
                (edit_id, *change, self.maybe(self.line(2, 4)), edit_time, arrival_time)
            )
        return self.with_repeats(edits)

    def token_events(self, count):
        events = []
        for event_id in self.ids(count):
            time_of_day = timedelta(
                hours=2, seconds=self.random.randrange(-600, 600, 20)
            )
            event_time = self.random.choice(DAYS[1::3]) + time_of_day
            trail_id = self.maybe(self.random.choice([1, 1, 1, 2, 3, -4]))
            arrival_time = event_time + self.random.choice(DELAYS)
            events.append(
                (
                    event_id,
                    trail_id,
                    self.maybe(self.token()),
                    self.maybe(event_time),
                    arrival_time,
                )
            )
        return self.with_repeats(events)

    def files(self, count):
        choice = self.random.choice

        def generate_content():
            line_endings = ["\n", "\r\n", "\r", "\n\n", "\r\r\n", "\u2028"]
            lines = (
                self.line() + choice(line_endings)
                for _ in range(self.random.randrange(5))
            )
            return choice(["", "", "\ufeff"]) + "".join(lines) + choice(["", "1,2"])

        texts = [
            "",
            "\n",
            "\ufeff",
            "\ufeff\ufeff1",
            "\r\n",
            *(generate_content() for _ in range(count)),
        ]
        names = (
            f"{self.random.choice('aBé𝟓\uffff')}-{i}.txt" for i in range(len(texts))
        )
        return [
            (name, self.random.choice("mmmMk"), text)
            for name, text in zip(names, texts)
        ]


def generate_edge_case_rows(seed, degenerate):
    """Generate rows for every table. ``degenerate`` adds patterns that match nearly anything."""
    generator = RandomRowGenerator(seed)
    choice = generator.random.choice
    lines = generator.lines(110)
    sources = [1, 1, 1, 2, -3]
    sequences = [
        (*row, generator.maybe(choice(sources)), *generator.times())
        for row in generator.numbered(lines)
    ]
    bulk_patterns = generator.numbered(generator.patterns(45, lines, degenerate))
    watch_patterns = generator.numbered(generator.patterns(25, lines, degenerate))
    quantities = [
        1.0,
        1.5,
        2.0,
        3.0,
        4.9,
        5.0,
        17.0,
        -0.5,
        -2.0,
        None,
        nan,
        2.0**63,
        inf,
    ]
    event_types = [
        "view",
        "click",
        "purchase",
        "error",
        "error",
        "signup",
        "signup,purchase",
        "",
        None,
    ]
    texts = lines + [line for _, line in watch_patterns]
    doc_texts = [text and text.replace(",", " ").replace("4", "4,") for text in texts]
    return {
        "seq_lines": sequences,
        "probe_lines": generator.numbered(generator.lines(15)),
        "watch_patterns": [
            (*row, choice(["audit", "Audit", "unlisted", None]))
            for row in watch_patterns
        ],
        "bulk_patterns": bulk_patterns,
        "line_files": generator.files(25),
        "token_events": generator.token_events(300),
        "seq_edits": generator.edits(sequences, 60),
        "pattern_edits": generator.edits(bulk_patterns, 90),
        "seq_labels": [
            (choice(sequences)[0], choice([True, False, False, None]))
            for _ in range(150)
        ],
        "lineitem": [
            (choice(range(30)), generator.maybe(choice(range(4))), choice(quantities))
            for _ in range(220)
        ],
        "events": [
            (
                choice(range(90)),
                generator.maybe(generator.moment()),
                generator.maybe(choice(range(6))),
                choice(event_types),
            )
            for _ in range(300)
        ],
        "documents": generator.numbered(doc_texts[: len(lines)]),
        "benchmark": generator.numbered(doc_texts[len(lines) :]),
    }


def write_edge_case_tables(data_dir, seed, degenerate=False):
    """Write :func:`generate_edge_case_rows` output to ``data_dir`` and return its path."""
    rows_by_table = generate_edge_case_rows(seed, degenerate)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table[name], schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)

"""A small edge-case dataset with frequent collisions, ties, hot keys and invalid values.

All names, texts and malformed messages are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from postkin.schemas import DIMENSION, TABLES

NAN, INFINITY = float("nan"), float("inf")
HOT_USER, HOT_POST = "wire", 7
USERS = [
    "ann",
    "Ann",
    "ann ",
    "",
    "émile",
    "Ωmega",
    "ｚ",
    "😀",
    *(f"user{n}" for n in range(30)),
]
POST_IDS = [-(2**63), -1, 0, 2**53 + 1, 2**63 - 1, *range(1, 150)]
TOP_KS = [None, -1, 0, 1, 2, 5, 12]
WORDS = [f"word{n}" for n in range(60)]
EDGE_CASE_WHITESPACE = [
    "",
    " ",
    "\N{NO-BREAK SPACE}\x1f",
    "\N{ZERO WIDTH SPACE}",
    "\N{LINE SEPARATOR}",
]
EDGE_CASE_TEXTS = [
    *EDGE_CASE_WHITESPACE,
    "null",
    '"',
    '""a""',
    "a,b",
    "a\nb",
    "a\r\nb\r",
    "\\",
    '\\"',
    " é😀",
    "#x",
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"null",
    b"[1]",
    b"{}",
    b'{"tweet_id": 1',
    b'{"tweet_id": 1, "user_id": "a", "text": "\xff"}',
    b'{"tweet_id": 1, "user_id": "a", "text": "x"} and more',
    b'[{"tweet_id": 1, "user_id": "a", "text": "x"}]',
    b'{"tweet_id": "1", "user_id": "a", "text": "x"}',
    b'{"tweet_id": 1.0, "user_id": "a", "text": "x"}',
    b'{"tweet_id": 9223372036854775808, "user_id": "a", "text": "x"}',
    b'{"Tweet_id": 1, "user_id": "a", "text": "x"}',
    b'{"tweet_id": 901, "user_id": 7, "text": [1,true], "lang": 3, "reply_to": "2"}',
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def write_data_folder(path: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to `path` as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in TABLES.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), path / f"{name}.parquet")
    return str(path)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    gen = _RandomDataGenerator(seed)
    likes = [
        (n, gen.maybe(gen.user()), gen.maybe(gen.post()), gen.time())
        for n in range(700)
    ]
    pairs = [gen.pair() for _ in range(700)]
    requests = [
        (gen.maybe(gen.user()), gen.maybe(gen.post()), gen.choice(TOP_KS))
        for _ in range(200)
    ]
    requests += [(user, post, 5) for post in (500, 502, 503) for user in USERS[:3]]
    tables = {
        "csv_records": [(3 * n - 9, gen.csv_record()) for n in range(200)],
        "post_log": [
            (5 * n, gen.post(), gen.user(), gen.maybe(gen.text()), gen.time())
            for n in range(300)
        ],
        "post_messages": [
            (2 * n, n % 3, gen.maybe(gen.time()), gen.time(), gen.message(n))
            for n in range(300)
        ],
        "post_vectors": [
            (
                n,
                gen.choice([-2, 3, 40]),
                gen.maybe(gen.post()),
                gen.maybe(gen.user()),
                gen.vector(),
            )
            for n in range(600)
        ],
        "stored_pairs": pairs
        + pairs[:40]
        + [(500, "ann", 501, "Ann", 0.9), (502, "ann", 502, "ann", 1.0)],
        "like_events": likes + likes[:30],
        "feed_views": [
            (
                n,
                gen.randrange(4),
                gen.maybe(gen.user()),
                gen.randint(1, 5),
                gen.post(),
                gen.time(),
            )
            for n in range(600)
        ],
        "rec_requests": [
            (n, *request, gen.time()) for n, request in enumerate(requests)
        ],
        "hyperplanes": [(n, gen.noise().tolist()) for n in range(80)],
        "search_vectors": [(n, gen.vector()) for n in range(40)],
        "open_sessions": list(enumerate([None, HOT_USER, "ann", "ann", "stranger"])),
    }
    return {name: gen.sample(rows, len(rows)) for name, rows in tables.items()}


class _RandomDataGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self._numbers = np.random.default_rng(seed)
        self._subjects = [self.noise() for _ in range(4)]

    def maybe(self, value: object) -> object:
        return None if self.random() < 0.04 else value

    def user(self) -> str:
        return HOT_USER if self.random() < 1 / 3 else self.choice(USERS)

    def post(self) -> int:
        return HOT_POST if self.random() < 1 / 3 else self.choice(POST_IDS)

    def score(self) -> float:
        edge_case = self.choice([-0.5, 0.0, 0.5, 0.8, 0.9, 1.0, 1.5, NAN, INFINITY])
        return self.choice([edge_case, self.uniform(-1, 1)])

    def pair(self) -> tuple:
        return tuple(
            map(
                self.maybe,
                (self.post(), self.user(), self.post(), self.user(), self.score()),
            )
        )

    def time(self) -> datetime:
        """Return a random timestamp. Many tie or are exactly an hour apart, and some fall in New York's DST gap."""
        start = self.choice(
            [
                datetime(2025, 3, 9, 1),
                datetime(2025, 3, 20, 12),
                datetime(2025, 3, 23, 23),
            ]
        )
        return start + timedelta(
            minutes=30 * self.randrange(6), microseconds=self.choice([0, 0, 1])
        )

    def text(self) -> str:
        if self.random() < 0.3:
            return "".join(self.choices(EDGE_CASE_TEXTS, k=self.randint(1, 2)))
        return " ".join(self.sample(WORDS[self.choice([0, 20, 40]) :][:8], 7))

    def csv_record(self) -> str:
        fields = [self.user(), self.text(), "1", "n/a", "2025-03-03", "extra"][
            : self.choice([1, 2, 5, 5, 5, 5, 6])
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    def message(self, index: int) -> bytes | None:
        if index % 9 == 0:
            return MALFORMED_MESSAGES[index // 9 % len(MALFORMED_MESSAGES)]
        fields = {"text": self.text(), "tweet_id": self.post(), "user_id": self.user()}
        post = {name: self.maybe(value) for name, value in fields.items()}
        evolved_fields = (
            {"lang": self.maybe("qaa"), "reply_to": self.choice([5, 5.5, None])}
            if index > 220
            else {}
        )
        return json.dumps(
            post | evolved_fields, ensure_ascii=self.random() < 0.5
        ).encode()

    def noise(self) -> np.ndarray:
        return self._numbers.standard_normal(DIMENSION)

    def vector(self) -> list | None:
        """Return a random vector. A third are duplicates; the rest are scaled noisy centroids, zero or invalid."""
        direction = (
            self.choice(self._subjects) + self.choice([0.1, 0.3, 1]) * self.noise()
        )
        scaled = (direction * self.choice([1e-20, 1, 1e20])).tolist()
        invalid_vectors = [
            None,
            [],
            scaled[1:],
            [*scaled, 1.0],
            *([value, *scaled[1:]] for value in (None, NAN, -INFINITY)),
        ]
        options = [
            self._subjects[0].tolist(),
            scaled,
            [0.0] * DIMENSION,
            self.choice(invalid_vectors),
        ]
        return self.choices(options, weights=[33, 50, 6, 11])[0]

"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postkin.llm.buffers import Texts
from tests.support import sample_data_dir

Doc = tuple[int | None, str | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row size count copies copy kept spans start end weight paths ids quality verdict lines dropped n_rows "
    "text_id fingerprint offset"
).split()


def random_text(n_words: int, seed: object) -> str:
    """Generate lines of random words, some containing non-ASCII characters."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices("etaoinshrdlucmé日", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "".join(
        word + ("\n" if rng.random() < 0.05 else " ") for word in words
    ).strip()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_texts(*texts: str) -> Texts:
    return Texts.of(pa.array(texts, pa.string()))


def edge_case_docs() -> list[Doc]:
    """Return documents with nulls in each column, blank and very long texts, and duplicate texts, rows and ids."""
    duplicate_text = random_text(120, "copied")
    passage = random_text(70, "passage")
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n\n ", "web"),
        (4, "word", "Web"),
        (5, duplicate_text, "books"),
        (6, duplicate_text, "web"),
        (None, duplicate_text, "web"),
        (7, duplicate_text + " more", "évora"),
        (8, random_text(90, "repeated"), "books"),
        (8, random_text(90, "repeated"), "books"),
        (9, random_text(80, "reused id"), "web"),
        (9, f"{random_text(60, 'other text')} {passage}", "web"),
        (None, f"{passage}\n{random_text(75, 'no id')}", None),
        (None, None, None),
        (-(2**63), random_text(30_000, "long"), "books"),
        (2**63 - 1, "a" * 3_000 + " ab" * 400 + "\x00\x00  😀\r\n", "web"),
    ]


def sample_docs(scale: str = "sf0.01") -> list[Doc]:
    table = pq.read_table(
        f"{sample_data_dir(scale)}/documents.parquet",
        columns=["doc_id", "text", "source"],
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def make_corpus(
    spark: SparkSession, docs: Iterable[Doc], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from `docs`, with an extra column for each name in `CONFLICTING_COLUMNS`."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, doc)) for doc in docs], schema)
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def collect_docs(df: DataFrame) -> list[Doc]:
    """Collect the documents from an operator's output, asserting that the extra columns are unchanged."""
    assert df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    rows = df.collect()
    assert all(list(row[3:]) == CONFLICTING_COLUMNS for row in rows)
    return [row[:3] for row in rows]

"""Exact deduplication using composable polynomial fingerprints, verified byte for byte.

The fingerprint of bytes b is the sum of b[i] * base**i modulo a prime (Karp and Rabin, 1987), for two bases.
A long text's fingerprint is therefore the sum of its chunks' fingerprints, each shifted by base**offset, so
chunks can be hashed on any executor and combined with a simple aggregation.

Texts that share a fingerprint are then compared chunk by chunk, also by aggregation: a group matches at an
offset if its minimum and maximum chunks there are equal. A task holds two chunks at a time, and partial
aggregation reduces millions of copies to two chunks per task before the shuffle. Mismatched groups are
rehashed with new bases until all groups match, so a hash collision costs time but never drops a document.
"""

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.llm.buffers import Texts, split_ranges, iter_text_batches
from postkin.llm.corpus import (
    KEY_TYPE,
    filter_and_deduplicate,
    select_keyed_texts,
    count_and_maybe_broadcast,
)
from postkin.llm.staging import Scratch, stage_table
from postkin.operators.joins import lookup_join

CHUNK_BYTES = 1 << 16
MERSENNE_PRIME = 2**31 - 1


@dataclass(frozen=True)
class Fingerprinter:
    """Computes polynomial hashes for two bases derived from `seed`. The result does not depend on `chunk_bytes`."""

    seed: int = 0
    chunk_bytes: int = CHUNK_BYTES
    modulus: int = MERSENNE_PRIME

    def __post_init__(self) -> None:
        if not (
            256 < self.modulus <= MERSENNE_PRIME and 0 < self.chunk_bytes <= 1 << 24
        ):
            raise ValueError(
                "the modulus must be a prime from 257 to 2**31 - 1, and a chunk at most 16 MiB"
            )

    def fingerprints(self, texts: DataFrame) -> DataFrame:
        """Return each `key` with its row count and `fingerprint`: the text's length and its two hashes."""
        is_long = F.octet_length("text") > self.chunk_bytes
        short_texts = texts.filter(~is_long).select(
            "key", F.lit(0).cast("long").alias("offset"), F.col("text").cast("binary")
        )
        long_text_chunks = _chunk_texts(
            texts.filter(is_long), "key", self.chunk_bytes
        ).repartition("key", "offset")
        schema = f"key {KEY_TYPE}, offset bigint, n_bytes bigint, first bigint, second bigint"
        hashed_chunks = short_texts.union(long_text_chunks).mapInArrow(
            self._shifted_hashes, schema
        )
        hashes = [F.sum(name) % self.modulus for name in ("first", "second")]
        fingerprint = F.array(F.sum("n_bytes"), *hashes).alias("fingerprint")
        return (
            hashed_chunks.groupBy(hashed_chunks.columns)
            .count()
            .groupBy("key")
            .agg(F.max("count").alias("n_rows"), fingerprint)
        )

    def bases(self) -> list[int]:
        return random.Random(self.seed).sample(range(2, self.modulus - 1), 2)

    def _shifted_hashes(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Hash each chunk independently, then shift the hash by the chunk's byte offset in its text."""
        powers = np.ones((2, 1), np.int64)
        while powers.shape[1] < self.chunk_bytes:
            powers = np.hstack(
                [powers, powers * self._shifts([powers.shape[1]]).T % self.modulus]
            )
        for batch, chunks in iter_text_batches(batches):
            data = chunks.data.astype(np.int64)
            chunk_hashes = np.array(
                [
                    powers[:, : end - start] @ data[start:end]
                    for start, end in pairwise(chunks.bounds)
                ]
            )
            offsets, offset_indices = np.unique(
                batch["offset"].to_numpy(), return_inverse=True
            )
            first_hashes, second_hashes = (
                chunk_hashes
                % self.modulus
                * self._shifts(offsets.tolist())[offset_indices]
                % self.modulus
            ).T
            hash_columns = {
                "n_bytes": np.diff(chunks.bounds),
                "first": first_hashes,
                "second": second_hashes,
            }
            yield pa.record_batch(
                {"key": batch["key"], "offset": batch["offset"], **hash_columns}
            )

    def _shifts(self, offsets: list[int]) -> np.ndarray:
        return np.array(
            [
                [pow(base, offset, self.modulus) for offset in offsets]
                for base in self.bases()
            ]
        ).T


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MERSENNE_PRIME
) -> DataFrame:
    """Group identical texts. Returns one row per `key`, with `n_rows`, `keep_id`, `group_size` and `kept`.

    The row with the largest `doc_id` in each group is kept; null IDs sort first. Null and empty texts form
    one group. `n_rows` is the number of rows sharing a key, all of which count toward `group_size`.
    """
    texts = select_keyed_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        fingerprints = unverified = scratch.table(
            Fingerprinter(0, chunk_bytes, modulus).fingerprints(texts)
        )
        for seed in count(1):
            collisions = _find_hash_collisions(texts, unverified, chunk_bytes, scratch)
            if collisions.isEmpty():
                break
            rehashed = Fingerprinter(seed, chunk_bytes, modulus).fingerprints(
                texts.join(count_and_maybe_broadcast(collisions), "key", "semi")
            )
            with_previous = rehashed.join(
                collisions.select("key", F.col("fingerprint").alias("earlier")), "key"
            )
            unverified = scratch.table(
                with_previous.selectExpr(
                    "key", "n_rows", "earlier || fingerprint AS fingerprint"
                )
            )
            fingerprints = scratch.table(
                fingerprints.join(collisions, "key", "anti").union(unverified)
            )
        group_aggs = [
            F.max("key.doc_id").alias("keep_id"),
            F.sum("n_rows").alias("group_size"),
        ]
        with_group_stats = lookup_join(
            fingerprints,
            fingerprints.groupBy("fingerprint").agg(*group_aggs),
            ["fingerprint"],
        )
        return stage_table(
            with_group_stats.selectExpr(
                "key",
                "n_rows",
                "keep_id",
                "group_size",
                "key.doc_id <=> keep_id AS kept",
            )
        )


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Deduplicate the corpus, keeping exactly one row per distinct text."""
    return filter_and_deduplicate(docs, find_exact_duplicates(docs, chunk_bytes))


def _find_hash_collisions(
    texts: DataFrame, fingerprints: DataFrame, chunk_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return the `key` and `fingerprint` of rows whose fingerprint is shared by non-identical texts."""
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    candidates = scratch.table(
        lookup_join(fingerprints, shared_fingerprints, ["fingerprint"], "semi").select(
            "key", "fingerprint"
        )
    )
    chunks = _chunk_texts(
        texts.join(count_and_maybe_broadcast(candidates), "key"),
        "fingerprint",
        chunk_bytes,
    )
    comparisons = chunks.groupBy("fingerprint", "offset").agg(
        (F.min("text") == F.max("text")).alias("agrees")
    )
    colliding_fingerprints = (
        comparisons.filter("NOT agrees").select("fingerprint").distinct()
    )
    return scratch.table(
        lookup_join(candidates, colliding_fingerprints, ["fingerprint"], "semi")
    )


def _chunk_texts(texts: DataFrame, label: str, chunk_bytes: int) -> DataFrame:
    """Split texts into one row per chunk, with the column named by `label`, the `offset` and the bytes in `text`."""
    schema = f"{label} {texts.schema[label].dataType.simpleString()}, offset bigint, text binary"
    return texts.select(label, "text").mapInArrow(
        partial(_chunk_batches, label, chunk_bytes), schema
    )


def _chunk_batches(
    label: str, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_batches(batches):
        text_indices, starts, _ = split_ranges(
            texts.bounds[:-1], texts.bounds[1:], chunk_bytes
        )
        chunks = Texts(texts.data, np.append(starts, len(texts.data))).to_arrow()
        offsets = starts - texts.bounds[text_indices]
        yield pa.record_batch(
            {label: batch[label].take(text_indices), "offset": offsets, "text": chunks}
        )

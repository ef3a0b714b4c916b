"""A Jaccard self-join on word shingles by chosen paths (Christiani, Pagh and Sivertsen, ICDE 2018).

A run starts with all texts in one bucket. A bucket is split by sampling shingles: each text goes to one
child per shingle that it chose, about 1 / threshold of them, so a similar pair stays together in one child
on average while dissimilar pairs die out. Small buckets are compared in full (`jaccard_tiles`). A large one
whose texts are so alike that splitting would not shrink it is a crowd (`jaccard_crowds`). Runs are repeated
until a pair right at the threshold is found with the target probability. They advance together, level by level.

Identical texts go through the join as one. Texts and shingles are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postkin.llm.buffers import Texts, counts_to_group_ids, iter_text_batches
from postkin.llm.corpus import (
    KEY_TYPE,
    filter_and_deduplicate,
    select_keyed_texts,
    count_and_maybe_broadcast,
)
from postkin.llm.jaccard_crowds import (
    CoreFinder,
    build_core_links,
    assign_cluster_blocks,
    assign_bucket_clusters,
)
from postkin.llm.jaccard_tiles import (
    TileComparer,
    assign_block,
    required_block_count,
    replicate_to_tiles,
)
from postkin.llm.shingles import SKETCH_BINS, build_shingle_sets
from postkin.llm.staging import Scratch, stage_table
from postkin.operators.components import connected_components
from postkin.operators.groups import collect_ordered_list
from postkin.operators.joins import lookup_join

# Random members by which the likeness of a large bucket's texts is judged.
_N_PROBES = 4

_PROFILE_SCHEMA = "n_shingles bigint, sketch binary, paths array<bigint>"


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links the texts whose sets of `shingle_words` consecutive words have a Jaccard similarity of `threshold` or more.

    Words are compared as they are. A text of fewer words is one shingle, and a text without words is linked
    only to its exact copies. Every reported link has been proved on the whole texts. `target_recall` is
    for the worst case, a pair at the threshold whose buckets are all split `max_depth` times.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.99
    small_bucket: int = 256
    max_depth: int = 8
    block_texts: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall < 1):
            raise ValueError("expected 0 < threshold <= 1 and 0 < target_recall < 1")
        if (
            min(self.shingle_words, self.small_bucket, self.max_depth, self.block_texts)
            < 1
        ):
            raise ValueError("sizes and the depth must be positive")

    def n_runs(self) -> int:
        """A pair's shared children are a branching process of mean 1. Runs are added until one is likely to survive."""
        survives = 1.0
        for _ in range(self.max_depth):
            survives = 1 - math.exp(-survives)
        return math.ceil(math.log(1 - self.target_recall) / math.log(1 - survives))

    def classes(self, docs: DataFrame) -> DataFrame:
        """One row per `key` with `n_rows`, `class_id`, `class_size`, `n_links`, `n_linked_texts` and `kept`.

        A class is a connected group of links. Its id is its smallest `doc_id`, and that row is the one kept;
        null ids come last. `n_links` counts the other rows that a row is linked to, exact copies and repeats
        included, and `n_linked_texts` the distinct texts among them that differ from its own.
        """
        texts = select_keyed_texts(docs)
        with Scratch(docs.sparkSession) as scratch:
            profiles = scratch.table(
                texts.mapInArrow(
                    partial(self._split, ["key"]), f"key {KEY_TYPE}, {_PROFILE_SCHEMA}"
                )
            )
            same_in_copies = [
                F.first(name).alias(name) for name in ("n_shingles", "sketch", "paths")
            ]
            totals = [
                F.count("*").alias("n_rows"),
                F.expr("min(struct(key.doc_id IS NULL AS last, key)) AS leader"),
            ]
            distinct = scratch.table(
                profiles.groupBy("key.text_id").agg(*totals, *same_in_copies)
            )

            texts = texts.select("key.text_id", "text")
            links = self._links(
                texts, distinct, self._leaves(texts, distinct, scratch), scratch
            )
            rows = (
                profiles.groupBy("key")
                .agg(F.count("*").alias("n_rows"))
                .select("*", "key.text_id")
            )
            classified = lookup_join(
                rows, _assign_duplicate_groups(distinct, links, scratch), ["text_id"]
            )
            described = [
                "leader.key.doc_id AS class_id",
                "class_size",
                "n_links",
                "n_linked_texts",
            ]
            return stage_table(
                classified.selectExpr(
                    "key", "n_rows", *described, "key = leader.key AS kept"
                )
            )

    def apply(self, docs: DataFrame) -> DataFrame:
        """The corpus with exactly one row of each class."""
        return filter_and_deduplicate(docs, self.classes(docs))

    def _leaves(
        self, texts: DataFrame, profiles: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """The members of the buckets that are not split further. Each level reads only the texts still being split."""
        leaves = []
        for depth in range(1, self.max_depth + 1):
            placed = scratch.table(self._placed(profiles))
            large = placed.filter("NOT is_small")
            if depth == self.max_depth or large.isEmpty():
                break
            judged = scratch.table(
                lookup_join(large, self._likeness(large, profiles), ["path"])
            )
            leaves += [
                placed.filter("is_small"),
                judged.filter("is_alike").drop("is_alike"),
            ]
            open_paths = (
                judged.filter("NOT is_alike")
                .groupBy("text_id")
                .agg(F.collect_list("path").alias("paths"))
            )
            if depth == 1:
                going_on = _join_texts(scratch.table(open_paths), texts)
            else:
                going_on = profiles.select("text_id", "text").join(
                    open_paths, "text_id"
                )
            split = going_on.mapInArrow(
                partial(self._split, texts.columns),
                f"text_id bigint, text string, {_PROFILE_SCHEMA}",
            )
            profiles = scratch.table(split)
        return reduce(DataFrame.unionByName, leaves, placed)

    def _placed(self, profiles: DataFrame) -> DataFrame:
        """The `path` and `text_id` of the members of all buckets of two or more, with `n_blocks` and `is_small`."""
        members = profiles.select(
            "text_id", "n_shingles", F.explode("paths").alias("path")
        )
        sizes = [
            F.count("*").alias("n"),
            required_block_count(self.block_texts, F.lit(True)).alias("n_blocks"),
        ]
        buckets = members.groupBy("path").agg(*sizes).filter("n > 1")
        placed = lookup_join(members, buckets, ["path"])
        return placed.select(
            "path",
            "text_id",
            "n_blocks",
            (F.col("n") <= self.small_bucket).alias("is_small"),
        )

    def _likeness(self, members: DataFrame, profiles: DataFrame) -> DataFrame:
        """Whether each bucket `is_alike`: its pairs would on average still meet after the last split."""
        probes = [
            F.min_by("text_id", F.xxhash64("path", "text_id", F.lit(probe)))
            for probe in range(_N_PROBES)
        ]
        drawn = members.groupBy("path").agg(F.array(*probes).alias("probes"))
        sketched = drawn.selectExpr(
            "path", "posexplode(probes) AS (probe, text_id)"
        ).join(profiles, "text_id")
        sketches = sketched.groupBy("path").agg(
            collect_ordered_list("sketch", "probe").alias("sketches")
        )
        pairs = combinations(
            [F.col("sketches")[probe] for probe in range(_N_PROBES)], 2
        )
        similarity = sum(starmap(_sketch_similarity, pairs)) / math.comb(_N_PROBES, 2)
        least = self.threshold * self.n_runs() ** (-1 / self.max_depth)
        return sketches.select("path", (similarity >= least).alias("is_alike"))

    def _links(
        self, texts: DataFrame, distinct: DataFrame, leaves: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Rows of a text, another that it reaches, and some of its links. Every link is counted in exactly one."""
        small = leaves.filter("is_small")
        large = leaves.filter("NOT is_small")
        blocks = small.select(
            "path",
            "text_id",
            assign_block("n_blocks").alias("block"),
            F.expr("n_blocks AS n_partners"),
        )
        if large.isEmpty():
            return self._compare(
                texts,
                distinct.withColumn("core", F.lit(None).cast("long")),
                blocks,
                scratch,
            )
        crowded = scratch.table(
            _join_texts(scratch.table(assign_bucket_clusters(large)), texts)
        )
        judged = scratch.table(
            CoreFinder(self.threshold, self.shingle_words).cores(crowded)
        )
        distinct = distinct.join(
            count_and_maybe_broadcast(judged.select("text_id", "core")),
            "text_id",
            "left",
        )
        compared = self._compare(
            texts,
            distinct,
            blocks.union(assign_cluster_blocks(judged, self.block_texts)),
            scratch,
        )
        return compared.union(scratch.table(build_core_links(distinct)))

    def _compare(
        self, texts: DataFrame, distinct: DataFrame, blocks: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Compare sketches first, so only texts with a likely link are shuffled. A core precedes all buckets."""
        comparer = TileComparer(self.threshold, self.shingle_words)
        leaves = F.sort_array(F.collect_set(F.struct("path", "block", "n_partners")))
        per_text = blocks.groupBy("text_id").agg(leaves.alias("leaves"))
        numbered = per_text.join(distinct, "text_id").selectExpr(
            "*", "posexplode(leaves) AS (number, leaf)"
        )
        earlier = (
            "array_compact(array(~core)) || slice(leaves.path, 1, number) AS earlier"
        )
        hopeful = comparer.screen(
            replicate_to_tiles(
                numbered.selectExpr("text_id", "n_rows", "sketch", "leaf.*", earlier)
            )
        )
        listed = F.collect_list(F.struct(*hopeful.drop("text_id").columns)).alias(
            "seats"
        )
        seated = _join_texts(
            scratch.table(hopeful.groupBy("text_id").agg(listed)), texts
        )
        return scratch.table(
            comparer.verify(seated.select("text_id", "text", F.inline("seats")))
        )

    def _split(
        self, carried: list[str], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Take each text one level down all its `paths`, or down from the roots of all runs if it has none yet."""
        roots = np.random.default_rng(self.seed).integers(
            1 << 64, size=self.n_runs(), dtype=np.uint64
        )
        for batch, texts in iter_text_batches(batches):
            sets = build_shingle_sets(texts, self.shingle_words)
            rows = np.arange(len(texts) + 1, dtype=np.int32)
            if "paths" in batch.schema.names:
                n_paths = pc.list_value_length(batch["paths"]).to_numpy()
                paths = batch["paths"].flatten().to_numpy()
            else:
                n_paths = np.full(len(texts), len(roots))
                paths = np.tile(roots, len(texts))
            owners = counts_to_group_ids(n_paths)
            parents, children = sets.sample(
                owners, paths.view(np.uint64), 1 / self.threshold
            )
            offsets = np.searchsorted(owners[parents], rows).astype(np.int32)
            yield pa.record_batch(
                {name: batch[name] for name in carried}
                | {
                    "n_shingles": sets.sizes(),
                    "sketch": Texts(
                        sets.sketches().ravel(), rows * SKETCH_BINS
                    ).to_arrow(),
                    "paths": pa.ListArray.from_arrays(offsets, children.view(np.int64)),
                }
            )


def _join_texts(table: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the text to a stored table with one row per `text_id`. Copies collapse before the shuffle."""
    wanted = texts.select("text_id", "text").join(
        count_and_maybe_broadcast(table.select("text_id")), "text_id", "semi"
    )
    return wanted.dropDuplicates(["text_id"]).join(table, "text_id")


def _assign_duplicate_groups(
    distinct: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Each distinct text with its link counts, and with the `leader` and size of its class."""
    totals = links.groupBy("text_id").agg(
        *(F.sum(name).alias(name) for name in ("linked_texts", "linked_rows"))
    )
    components = connected_components(links, "text_id", "reaches").withColumnRenamed(
        "node", "text_id"
    )
    joined = distinct.join(totals, "text_id", "left").join(
        components, "text_id", "left"
    )
    counts = [
        "n_rows - 1 + coalesce(linked_rows, 0) AS n_links",
        "coalesce(linked_texts, 0) AS n_linked_texts",
    ]
    component = "coalesce(component, text_id) AS component"
    texts = scratch.table(
        joined.selectExpr("text_id", "n_rows", "leader", component, *counts)
    )
    classes = texts.groupBy("component").agg(
        F.min("leader").alias("leader"), F.sum("n_rows").alias("class_size")
    )
    return lookup_join(texts.drop("leader", "n_rows"), classes, ["component"])


def _sketch_similarity(left: Column, right: Column) -> Column:
    """`estimated_similarity` for two sketch columns."""
    bins = F.sequence(F.lit(1), F.lit(SKETCH_BINS))
    equal = F.filter(
        bins, lambda at: F.substring(left, at, 1) == F.substring(right, at, 1)
    )
    n_unused = F.size(F.filter(equal, lambda at: F.substring(left, at, 1) == bytes(1)))
    return (F.size(equal) - n_unused) / F.greatest(SKETCH_BINS - n_unused, F.lit(1))

"""Persistent vector indexes: an append-only flat index and an immutable approximate index."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postkin.functions.encoders import DEFAULT_ENCODER, Encoder
from postkin.functions.matrices import SCORE_DECIMALS, unit_rows
from postkin.operators.approximate import PROBE_WIDTH, index_for_top_k
from postkin.operators.cell_index import CellIndex, Layout
from postkin.operators.groups import assign_ids
from postkin.operators.joins import broadcast_up_to_limit
from postkin.operators.posts import embed_posts
from postkin.operators.search import (
    top_k_selector,
    closeness,
    exact_knn,
    rank_neighbours,
)
from postkin.operators.tiles import (
    Metric,
    ScoredPairs,
    Tile,
    select_all_pairs,
    score_between,
    score_exhaustively,
)
from postkin.operators.vectors import (
    has_valid_embedding,
    l2_normalize,
    get_valid_vectors,
    drop_zero_vectors,
)
from postkin.schemas import DIMENSION
from postkin.sources.folders import Folder
from postkin.sources.matrices import frame_to_matrix, matrix_to_frame
from postkin.sources.tables import LoadTable
from postkin.workspace import checkpoint_frame

_ENTRY_SCHEMA = "vector_id bigint, row_id bigint, tweet_id bigint, user_id string, embedding array<float>"

# Quantization step in radians. Angles are stored as integer multiples of it.
_ANGLE_STEP = 1e-6


class FlatIndex(LoadTable):
    """Index of L2-normalized vectors with consecutive IDs and source post metadata."""

    def __init__(self, folder: Folder, dimension: int = DIMENSION):
        super().__init__(folder, _ENTRY_SCHEMA)
        self.dimension = dimension

    def add(self, vectors: DataFrame, load_id: int | None = None) -> None:
        """Append the valid vectors from one or more batches, assigning the next IDs. Posts are not deduplicated.

        ID assignment sorts only the composite row key (`batch_id`, `row_id`).
        """
        valid_vectors = get_valid_vectors(vectors, self.dimension)
        key_cols = ["batch_id", "row_id"]
        ids, n_entries = assign_ids(
            valid_vectors.select(key_cols), key_cols, "vector_id", self.size()
        )
        self._store(
            valid_vectors.join(broadcast_up_to_limit(ids, n_entries), key_cols), load_id
        )

    def add_texts(
        self,
        posts: DataFrame,
        encoder: Encoder = DEFAULT_ENCODER,
        load_id: int | None = None,
    ) -> None:
        """Embed and append posts with non-null text, in `row_id` order.

        IDs are assigned before embedding to keep the vectors out of the sort.
        """
        entries, _ = assign_ids(
            posts.filter("text IS NOT NULL"), ["row_id"], "vector_id", self.size()
        )
        self._store(embed_posts(entries, encoder), load_id)

    def size(self) -> int:
        return 0 if self.last_load() is None else self.read().count()

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return the `k` nearest entries (`rank`, `vector_id`, `distance`) per `query_id` with a valid `embedding`.

        `distance` is the squared Euclidean distance between the L2-normalized query and the stored vector.
        """
        valid_queries = queries.filter(has_valid_embedding(self.dimension)).selectExpr(
            "query_id AS id", "embedding"
        )
        metric = Metric(
            lambda left, right: closeness(unit_rows(left), right), prepare=np.asarray
        )
        neighbours = exact_knn(
            valid_queries,
            self.read().selectExpr("vector_id AS id", "embedding"),
            k,
            measure=metric,
        )
        return neighbours.selectExpr(
            "left.id AS query_id",
            "rank",
            "right.id AS vector_id",
            "abs(score) AS distance",
        )

    def with_posts(self, hits: DataFrame) -> DataFrame:
        """Add `tweet_id` and `user_id` by joining on `vector_id`. Unmatched rows are dropped."""
        hits = checkpoint_frame(hits)
        return hits.join(
            self.matching(hits, ["vector_id"]).select(
                "vector_id", "tweet_id", "user_id"
            ),
            "vector_id",
        )

    def _store(self, entries: DataFrame, load_id: int | None) -> None:
        self.append(
            l2_normalize(
                entries.select(
                    "vector_id", "row_id", "tweet_id", "user_id", "embedding"
                )
            ),
            load_id,
        )


@dataclass(frozen=True)
class ApproximateIndex:
    """An on-disk `CellIndex` of posts. Searches read only the leaves that could contain a result."""

    folder: Folder

    @classmethod
    def build(
        cls, posts: DataFrame, folder: Folder, k: int = 10, layout: Layout = Layout()
    ) -> "ApproximateIndex":
        """Build a `k`-nearest-neighbour index of posts in a new folder. The settings are written last."""
        corpus = checkpoint_frame(
            drop_zero_vectors(posts).selectExpr("tweet_id AS id", "embedding")
        )
        index = index_for_top_k(corpus, k, layout)
        stored_index = cls(folder)
        matrix_to_frame(folder.spark, index.centres, "bucket", "centre").write.parquet(
            (folder / "centres").path
        )
        _with_radii(index).write.parquet((folder / "leaves").path)
        stored_index._vectors().rewrite(index.vectors)
        (folder / "settings").write_record({"k": k})
        return stored_index

    def search(self, queries: DataFrame, probe_width: int = PROBE_WIDTH) -> DataFrame:
        """Return the most similar posts for each `query_id` with a valid, non-zero `embedding`.

        Probe the `probe_width` nearest leaves for an initial top k. Then search every leaf that, given its centre
        and radius, could contain a post scoring at least as high as the k-th result, so no neighbour is missed.
        """
        k = (self.folder / "settings").read_record("k bigint").k
        leaves = (self.folder / "leaves").read_parquet(
            "leaf bigint, embedding array<float>, bucket bigint, radius int"
        )
        index = CellIndex(
            self._vectors().read(),
            frame_to_matrix(
                (self.folder / "centres").read_parquet(
                    "bucket bigint, centre array<double>"
                )
            ),
            leaves.drop("radius"),
        )
        valid_queries = checkpoint_frame(
            drop_zero_vectors(queries).selectExpr("query_id AS id", "embedding")
        )
        probes = index.nearest_leaves(valid_queries, max(probe_width, k))
        probed_vectors = self._vectors().matching(probes, ["bucket"]).drop("load")
        initial_top_k = rank_neighbours(
            score_between(probes, probed_vectors, top_k_selector(k)), k
        )
        queries_with_radii = checkpoint_frame(
            valid_queries.join(
                initial_top_k.groupBy("left.id").agg(_max_angle().alias("radius")), "id"
            )
        )
        # A leaf stored without a radius could contain any vector, so default to the maximum angle.
        overlapping_leaves = score_exhaustively(
            queries_with_radii,
            leaves.fillna({"radius": int(np.pi / _ANGLE_STEP) + 1}),
            _select_overlapping,
        )
        candidates = self._vectors().matching(
            overlapping_leaves.selectExpr("right.leaf AS bucket"), ["bucket"]
        )
        neighbours = exact_knn(valid_queries, candidates.select("id", "embedding"), k)
        return neighbours.selectExpr(
            "left.id AS query_id", "rank", "right.id AS tweet_id", "score AS similarity"
        )

    def _vectors(self) -> LoadTable:
        return LoadTable(
            self.folder / "vectors",
            "id bigint, embedding array<float>, bucket bigint",
            ["bucket"],
        )


def _with_radii(index: CellIndex) -> DataFrame:
    """Return the leaves with a `radius` column: the angle from each leaf's centre to its farthest vector."""
    centres = index.leaves.selectExpr("leaf", "embedding", "leaf AS bucket")
    scored_pairs = score_between(centres, index.vectors, select_all_pairs)
    return index.leaves.join(
        scored_pairs.groupBy("left.leaf").agg(_max_angle().alias("radius")), "leaf"
    )


def _max_angle() -> Column:
    """Return an aggregate expression for the angle of the minimum `score`, padded to cover rounding error."""
    min_score = F.greatest(F.min("score") - 10**-SCORE_DECIMALS, F.lit(-1.0))
    return F.ceil(F.acos(min_score) / _ANGLE_STEP).cast("int")


def _select_overlapping(tile: Tile) -> ScoredPairs:
    """Select one pair for each right row whose angle to some left row is at most the sum of their radii."""
    left_radii, right_radii = tile.sides("radius")
    thresholds = (
        np.cos(np.minimum((left_radii[:, None] + right_radii) * _ANGLE_STEP, np.pi))
        - 10**-SCORE_DECIMALS
    )
    overlap_mask = tile.scores >= thresholds
    columns = np.flatnonzero(overlap_mask.any(axis=0))
    rows = overlap_mask.argmax(axis=0)[columns]
    return rows, columns, tile.scores[rows, columns]

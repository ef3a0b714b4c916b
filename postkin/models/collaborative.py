"""Author recommendations from likes alone, using implicit-feedback matrix factorisation (Hu et al., ICDM 2008).

The model is trained on all likes. Each user's top-scoring authors are then retrieved from a `CellIndex`,
widening the search as needed.
"""

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.operators.approximate import PROBE_WIDTH, widening_search
from postkin.operators.cell_index import CellIndex, Level
from postkin.operators.groups import assign_ids, add_group_row_number, top_per_group
from postkin.operators.joins import broadcast_up_to_limit, lookup_join
from postkin.operators.recommend import DEFAULT_TOP_K
from postkin.operators.search import top_k_selector, rank_neighbours
from postkin.operators.tiles import Metric, cosine_metric
from postkin.workspace import checkpoint_frame, checkpoint_with_count


def collaborative_recommendations(
    accepted_likes: DataFrame,
    k: int = DEFAULT_TOP_K,
    n_factors: int = 16,
    width: int = PROBE_WIDTH,
    seed: int = 0,
) -> DataFrame:
    """Return each user's top `k` authors among those liked only by other users, or all of them if there are fewer.

    Candidates come from an index search on the user's latent factors, plus the most popular eligible authors,
    which guarantees a full list. `score` is the model's predicted preference.
    """
    like_counts, n_pairs = checkpoint_with_count(
        accepted_likes.filter("user_id != author").groupBy("user_id", "author").count()
    )
    if n_pairs == 0:
        return like_counts.selectExpr(
            "user_id", "1 AS rank", "author AS recommended_user", "0D AS score"
        )
    users = broadcast_up_to_limit(
        *assign_ids(like_counts.select("user_id").distinct(), ["user_id"], "user")
    )
    liker_counts = like_counts.groupBy("author").agg(F.count("*").alias("n_likers"))
    # An author's item ID is their popularity rank.
    authors = broadcast_up_to_limit(
        *assign_ids(liker_counts, [F.desc("n_likers"), "author"], "item")
    )
    indexed_likes = lookup_join(
        lookup_join(like_counts, users, ["user_id"]), authors, ["author"]
    )
    ratings = checkpoint_frame(
        indexed_likes.selectExpr("user", "item", "log2(1 + count) AS rating")
    )
    user_factors, item_factors = fit_factors(ratings, n_factors, seed)

    self_pairs = users.join(authors, F.col("user_id") == F.col("author")).select(
        "user", "item"
    )
    excluded = checkpoint_frame(ratings.select("user", "item").union(self_pairs))
    candidates = _get_index_candidates(
        user_factors, item_factors, excluded, k, width
    ).union(_get_popular_candidates(user_factors, item_factors, excluded, k))
    eligible = candidates.join(excluded, ["user", "item"], "left_anti")
    scores = eligible.groupBy("user", "item").agg(F.max("score").alias("score"))
    ranked = top_per_group(scores, ["user"], [F.desc("score"), "item"], k)
    recommendations = lookup_join(ranked.join(users, "user"), authors, ["item"])
    return recommendations.selectExpr(
        "user_id", "rank", "author AS recommended_user", "score"
    )


def fit_factors(
    ratings: DataFrame, n_factors: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS on all ratings and return the user and item factors as (`id`, `embedding`). IDs must fit in 32 bits."""
    n_blocks = ratings.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=n_factors, implicitPrefs=True, alpha=10, regParam=1, maxIter=6, seed=seed
    )
    model = als.setNumBlocks(n_blocks).fit(ratings)
    columns = ["bigint(id) AS id", "features AS embedding"]
    return checkpoint_frame(model.userFactors.selectExpr(*columns)), checkpoint_frame(
        model.itemFactors.selectExpr(*columns)
    )


def _get_index_candidates(
    user_factors: DataFrame,
    item_factors: DataFrame,
    excluded: DataFrame,
    k: int,
    width: int,
) -> DataFrame:
    """Retrieve each user's top `k` eligible authors from the index.

    Excluded authors are filtered out during scoring, so each task emits only `k` rows per user.
    """
    index = CellIndex.build(item_factors, item_factors.count())
    dot_metric = Metric(cosine_metric.score, prepare=np.asarray)
    excluded_by_user = excluded.groupBy(F.col("user").alias("id")).agg(
        F.collect_list("item").alias("barred")
    )

    def search(probes: DataFrame, level: Level) -> DataFrame:
        return rank_neighbours(
            index.score(probes, level, top_k_selector(k), dot_metric, keep=k), k
        )

    neighbours = widening_search(
        index,
        checkpoint_frame(user_factors.join(excluded_by_user, "id", "left")),
        k,
        width,
        search,
    )
    return neighbours.selectExpr("left.id AS user", "right.id AS item", "score")


def _get_popular_candidates(
    user_factors: DataFrame, item_factors: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Score the `k` most popular authors for each user, plus one more per author excluded for that user."""
    top_items = user_factors.selectExpr(
        "id AS user", f"explode(sequence(0L, {k - 1})) AS item"
    )
    extra_items = add_group_row_number(excluded, ["user"], ["item"], "turn").selectExpr(
        "user", f"turn + {k - 1} AS item"
    )
    candidates = lookup_join(
        top_items.union(extra_items),
        user_factors.selectExpr("id AS user", "embedding AS taste"),
        ["user"],
    )
    factor_pairs = lookup_join(
        candidates, item_factors.selectExpr("id AS item", "embedding"), ["item"]
    )
    dot_product = "aggregate(zip_with(taste, embedding, (a, b) -> double(a) * b), 0D, (total, term) -> total + term)"
    return factor_pairs.selectExpr("user", "item", f"round({dot_product}, 6) AS score")

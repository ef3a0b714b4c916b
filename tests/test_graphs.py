import random
from itertools import combinations, pairwise

from postkin.operators.communities import detect_author_communities
from postkin.operators.components import group_connected_posts
from postkin.operators.influence import compute_author_pagerank
from postkin.schemas import PAIR
from tests.support import SMALL_BATCH_SETTINGS, assert_rows, collect_sorted, settings


def test_finds_chain_and_star_components_across_partitions(spark):
    rng = random.Random(0)
    post_ids = rng.sample(range(-2000, 2000), 1500)
    groups = [post_ids[:900], post_ids[900:1000], post_ids[1000:]]
    edges = [
        *pairwise(groups[0]),
        *pairwise(groups[1]),
        *((max(groups[2]), post_id) for post_id in groups[2]),
    ]
    pairs_df = spark.createDataFrame(
        [(src, "ann", dst, "bob", 0.9) for src, dst in rng.sample(edges, len(edges))],
        PAIR,
    )
    with settings(spark, SMALL_BATCH_SETTINGS):
        assert_rows(
            group_connected_posts(pairs_df),
            [
                (post_id, min(group), len(group))
                for group in groups
                for post_id in group
            ],
        )


def test_hub_author_does_not_merge_communities(spark):
    cliques = [[f"{letter}{n}" for n in range(8)] for letter in "abcd"]
    edges = [edge for clique in cliques for edge in combinations([*clique, "wire"], 2)]
    communities_df = detect_author_communities(
        spark.createDataFrame([(1, src, 2, dst, 0.9) for src, dst in edges], PAIR)
    )
    assert_rows(
        communities_df.filter("user_id != 'wire'").select("user_id", "community"),
        [(member, clique[0]) for clique in cliques for member in clique],
    )


def test_pagerank_matches_with_and_without_broadcast(spark):
    edges = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("d", "a")]
    edges_df = spark.createDataFrame(edges, "user_id string, author string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        no_broadcast_df = compute_author_pagerank(
            edges_df, n_iterations=3, max_broadcast_rows=0, lane_links=1
        )
        assert_rows(
            no_broadcast_df,
            collect_sorted(compute_author_pagerank(edges_df, n_iterations=3)),
        )

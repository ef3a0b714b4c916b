"""Data quality and cross-table consistency checks for the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.operators.edges import NON_NULL_FILTER, filter_valid_pairs
from postkin.operators.joins import lookup_join
from postkin.operators.posts import deduplicate_log, get_post_authors
from postkin.operators.quantiles import explode_percentiles, percentile_sketch
from postkin.operators.vectors import get_valid_vectors
from postkin.schemas import PAIR_COLUMNS, POST_COLUMNS

# Single-precision cosine similarity can fall slightly outside [-1, 1].
MAX_PLAUSIBLE_SCORE = 1.001
SCORE_PERCENTILES = (1, 5, 25, 50, 75, 90, 95, 99)


def reconcile(log: DataFrame, published: DataFrame) -> DataFrame:
    """Reconcile the log with the topic, returning row, version and author counts and a match status per post ID."""
    records = log.select(*POST_COLUMNS, "line_id").unionByName(
        published, allowMissingColumns=True
    )
    versions = records.groupBy(*POST_COLUMNS).agg(
        F.count("line_id").alias("n_lines"),
        F.count("message_id").alias("n_messages"),
        F.min("line_id").alias("first_line"),
        F.min("message_id").alias("first_message"),
    )
    # The sources match if the earliest log line and the earliest message contain the same version.
    status_expr = """
        CASE WHEN sum(n_messages) = 0 THEN 'log_only'
             WHEN sum(n_lines) = 0 THEN 'topic_only'
             WHEN min_by(first_message, first_line) = min(first_message) THEN 'same'
             ELSE 'differs'
        END AS status"""
    return versions.groupBy("tweet_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_messages").alias("n_messages"),
        F.count("*").alias("n_versions"),
        F.count_distinct("user_id").alias("n_authors"),
        F.expr(status_expr),
    )


def audit_pairs(pairs: DataFrame, log: DataFrame) -> DataFrame:
    """Count the rows of the similarity table by the first validation check they fail."""
    pair_counts = pairs.groupBy(*PAIR_COLUMNS).count()
    authors = get_post_authors(log)
    for side in (1, 2):
        side_authors = authors.selectExpr(
            f"tweet_id AS tweet_id_{side}", f"author AS author_{side}"
        )
        pair_counts = lookup_join(
            pair_counts, side_authors, [f"tweet_id_{side}"], "left"
        )
    finding_expr = f"""
        CASE WHEN NOT ({NON_NULL_FILTER}) THEN 'incomplete'
             WHEN abs(similarity) > {MAX_PLAUSIBLE_SCORE} THEN 'bad_score'
             WHEN tweet_id_1 = tweet_id_2 THEN 'self_pair'
             WHEN author_1 IS NULL OR author_2 IS NULL THEN 'unknown_post'
             WHEN author_1 != user_id_1 OR author_2 != user_id_2 THEN 'wrong_author'
             ELSE 'ok'
        END AS finding"""
    return pair_counts.groupBy(F.expr(finding_expr)).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_distinct")
    )


def compute_post_coverage(
    log: DataFrame, encoded_posts: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Count posts per log date, including how many have a valid vector, a stored pair, or neither."""
    valid_pairs = filter_valid_pairs(pairs).filter("tweet_id_1 != tweet_id_2")
    coverage_flags = (
        get_valid_vectors(encoded_posts)
        .selectExpr("tweet_id", "true AS is_vector")
        .unionByName(
            valid_pairs.selectExpr(
                "explode(array(tweet_id_1, tweet_id_2)) AS tweet_id",
                "false AS is_vector",
            )
        )
        .groupBy("tweet_id")
        .agg(
            F.expr("bool_or(is_vector) AS has_vector"),
            F.expr("bool_or(NOT is_vector) AS has_pairs"),
        )
    )
    return (
        deduplicate_log(log)
        .join(coverage_flags, "tweet_id", "left")
        .groupBy(F.expr("date(logged_at) AS log_date"))
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if("has_vector").alias("n_with_vector"),
            F.count_if("has_pairs").alias("n_with_pairs"),
            F.expr("count_if(has_vector IS NULL) AS n_with_neither"),
        )
    )


def compute_score_percentiles(
    pairs: DataFrame, percentiles: Sequence[int] = SCORE_PERCENTILES
) -> DataFrame:
    """Compute approximate similarity percentiles separately for same-author and cross-author pairs."""
    groups = filter_valid_pairs(pairs).groupBy(
        F.expr("user_id_1 = user_id_2 AS same_author")
    )
    summary = groups.agg(
        F.count("*").alias("n_rows"), percentile_sketch("similarity", percentiles)
    )
    percentile_rows = explode_percentiles(summary, "similarity", percentiles)
    return percentile_rows.select("same_author", "percentile", "n_rows", "similarity")


def audit_retention(
    posts: DataFrame,
    archived_posts: DataFrame,
    pairs: DataFrame,
    archived_pairs: DataFrame,
    expired_posts: DataFrame,
) -> DataFrame:
    """Return the `expired` flag, remaining hash key, and retained and archived pair counts per post in any table."""
    post_ids_expr = "explode(array_distinct(array(tweet_id_1, tweet_id_2))) AS tweet_id"
    post_refs = pairs.selectExpr(post_ids_expr, "true AS is_kept").union(
        archived_pairs.selectExpr(post_ids_expr, "false")
    )
    for post_table in (posts, archived_posts.select("tweet_id")):
        post_refs = post_refs.unionByName(post_table, allowMissingColumns=True)
    agg_exprs = [
        "max(hash_key) AS hash_key",
        "count_if(is_kept) AS n_kept",
        "count_if(NOT is_kept) AS n_archived",
    ]
    per_post = (
        post_refs.filter("tweet_id IS NOT NULL")
        .groupBy("tweet_id")
        .agg(*map(F.expr, agg_exprs))
    )
    flagged = per_post.join(
        expired_posts.selectExpr("tweet_id", "true AS is_old"), "tweet_id", "left"
    )
    return flagged.selectExpr(
        "tweet_id", "is_old IS NOT NULL AS expired", "hash_key", "n_kept", "n_archived"
    )

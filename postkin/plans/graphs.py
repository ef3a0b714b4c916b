"""Jobs that analyze the recommendation graphs: connected posts, author communities and PageRank."""

from pyspark.sql import DataFrame, SparkSession

from postkin.operators import communities, components, edges, influence
from postkin.operators.likes import get_accepted_likes
from postkin.sources.datasets import Dataset


def author_similarity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the post similarity graph into an author graph."""
    return edges.build_author_graph(Dataset(spark, data_dir).pairs())


def post_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group posts into connected components over high-similarity edges."""
    return components.group_connected_posts(Dataset(spark, data_dir).pairs())


def author_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of authors who write similar posts."""
    return communities.detect_author_communities(Dataset(spark, data_dir).pairs())


def author_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by PageRank on the user-to-author like graph."""
    data = Dataset(spark, data_dir)
    return influence.compute_author_pagerank(
        get_accepted_likes(data["like_events"], data["post_log"])
    )

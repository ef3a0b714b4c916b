"""Property checks for jobs with no exact expected output: sampling, approximation and model training.

Each check takes a job's result and data directory, and computes the ground truth by brute force.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.functions.encoders import DEFAULT_ENCODER
from postkin.operators.edges import to_directed_edges
from postkin.operators.groups import top_per_group
from postkin.workspace import checkpoint_frame
from tests.support import (
    assert_rows,
    check_against_sql,
    cosine_matrix,
    collect_sorted,
    sql_rows,
)

CUTOFF = "TIMESTAMP '2025-03-24'"
PUBLISHABLE_QUERY = "SELECT record_id, user_id, clean_text FROM export_records WHERE user_id IS NOT NULL AND clean_text <> ''"
# Quality metrics are statistical, so their thresholds are only enforced with at least this many rows.
MIN_ROWS = 1000

CHECKS: dict[str, Callable[[DataFrame, str], None]] = {}


def check(
    function: Callable[[DataFrame, str], None],
) -> Callable[[DataFrame, str], None]:
    CHECKS[function.__name__] = function
    return function


def verify(job: str, result: DataFrame, data_dir: str) -> None:
    """Validate a job's result with its registered property check, falling back to its reference SQL."""
    if job in CHECKS:
        CHECKS[job](checkpoint_frame(result), data_dir)
    else:
        check_against_sql(result, data_dir, job)


def group_by_first_column(rows: Iterable[tuple]) -> dict[object, list]:
    """Group rows by their first column, storing the other columns as a tuple, or a scalar if there is only one."""
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values[0] if len(values) == 1 else tuple(values))
    return groups


def ranked_lists(
    result: DataFrame, key_col: str, rank_col: str, *value_cols: str
) -> dict[object, list]:
    """Return each key's values ordered by `rank_col`, asserting that ranks are consecutive from 1."""
    rows = collect_sorted(result, key_col, rank_col, *value_cols)
    for ranks in group_by_first_column(row[:2] for row in rows).values():
        assert ranks == list(range(1, len(ranks) + 1))
    return group_by_first_column((row[0], *row[2:]) for row in rows)


@check
def publish_posts(result, data_dir):
    assert_rows(result.drop("tweet_id"), sql_rows(data_dir, PUBLISHABLE_QUERY))
    ids = [tweet_id for _, tweet_id in collect_sorted(result, "record_id", "tweet_id")]
    assert ids == sorted(set(ids))


@check
def stream_publish_posts(result, data_dir):
    posts = collect_sorted(result)
    records = sorted(sql_rows(data_dir, PUBLISHABLE_QUERY))
    assert [post[1:] for post in posts] == [record[1:] for record in records]
    assert len({tweet_id for tweet_id, _, _ in posts}) == len(posts)


@check
def republish_log(result, data_dir):
    missing_sql = """SELECT tweet_id, user_id, text
                 FROM first_lines ANTI JOIN valid_messages USING (tweet_id) WHERE text IS NOT NULL"""
    assert_rows(result.drop("value"), sql_rows(data_dir, missing_sql))
    for tweet_id, user_id, text, value in result.collect():
        assert json.loads(value) == {
            "tweet_id": tweet_id,
            "user_id": user_id,
            "text": text,
        }


class FeedRules:
    def __init__(self, data_dir: str):
        self.posts = {
            row[0]: row[1:]
            for row in sql_rows(
                data_dir, "SELECT tweet_id, user_id, text FROM first_lines"
            )
        }
        self.authors = {
            user for (user,) in sql_rows(data_dir, "SELECT user_id FROM post_log")
        }
        excluded_sql = """SELECT user_id, tweet_id FROM first_lines
                    UNION SELECT user_id, tweet_id FROM like_events SEMI JOIN post_log USING (tweet_id)"""
        self._closed = group_by_first_column(sql_rows(data_dir, excluded_sql))

    def assert_drawn(
        self,
        viewer: str,
        sampled: list[int],
        sample_size: int = 5,
        extra_excluded: Iterable[int] = (),
    ) -> None:
        excluded = {
            *self._closed[viewer],
            *(post for post in extra_excluded if post in self.posts),
        }
        assert all(post in self.posts and post not in excluded for post in sampled)
        assert (
            len(set(sampled))
            == len(sampled)
            == min(sample_size, len(self.posts) - len(excluded))
        )


@check
def feed_sample(result, data_dir):
    rules = FeedRules(data_dir)
    feeds = ranked_lists(result, "viewer_id", "slot", "tweet_id", "author", "text")
    assert feeds.keys() <= rules.authors
    for viewer in rules.authors:
        rules.assert_drawn(viewer, [post[0] for post in feeds[viewer]])
        assert all(rules.posts[post[0]] == post[1:] for post in feeds[viewer])


@check
def feed_refill(result, data_dir):
    latest_feeds_sql = """
        SELECT viewer_id, tweet_id, (viewer_id, tweet_id) IN (SELECT (user_id, tweet_id) FROM accepted_likes)
        FROM (SELECT * FROM feed_views QUALIFY feed_id = max(feed_id) OVER (PARTITION BY viewer_id))
        WHERE viewer_id IS NOT NULL GROUP BY viewer_id, tweet_id ORDER BY min(slot), tweet_id"""
    rules = FeedRules(data_dir)
    before = group_by_first_column(sql_rows(data_dir, latest_feeds_sql))
    after = ranked_lists(result, "viewer_id", "slot", "kept_tweet_id", "new_tweet_id")
    assert after.keys() <= before.keys()
    for viewer, feed in before.items():
        retained = [(post, None) for post, is_liked in feed if not is_liked]
        sampled = [new_post for _, new_post in after[viewer][len(retained) :]]
        assert after[viewer] == retained + [(None, post) for post in sampled]
        rules.assert_drawn(
            viewer, sampled, len(feed) - len(retained), [post for post, _ in feed]
        )


@check
def stream_live_feeds(result, data_dir):
    rules = FeedRules(data_dir)
    feeds = ranked_lists(result, "viewer_id", "slot", "tweet_id", "author")
    viewers = rules.authors | {
        user for (user,) in sql_rows(data_dir, "SELECT user_id FROM like_events")
    } - {None}
    assert feeds.keys() <= viewers
    for viewer in viewers:
        rules.assert_drawn(viewer, [post for post, _ in feeds[viewer]])
        assert all(rules.posts[post][0] == author for post, author in feeds[viewer])


@check
def home_pages(result, data_dir):
    pages_sql = """
        SELECT user_id, n_lines, seed_tweet_id, coalesce(list(recommended_user ORDER BY rank) FILTER (rank > 0), [])
        FROM (SELECT user_id, count(*) AS n_lines FROM post_log GROUP BY user_id)
        LEFT JOIN latest_seeds USING (user_id) LEFT JOIN latest_answers USING (user_id, seed_tweet_id) GROUP BY ALL"""
    assert_rows(result.drop("feed"), sql_rows(data_dir, pages_sql))
    rules = FeedRules(data_dir)
    for viewer, feed in collect_sorted(result, "user_id", "feed"):
        rules.assert_drawn(viewer, feed)


def assert_embeddings(result: DataFrame) -> None:
    """Assert that embeddings depend only on the text and that word overlap increases cosine similarity."""
    embedding_by_text = {}
    for text, embedding in result.select("text", "embedding").collect():
        assert len(embedding) == 384 and np.isfinite(embedding).all()
        assert embedding_by_text.setdefault(text, embedding) == embedding
    if not embedding_by_text:
        return
    word_sets = [set(text.lower().split()) for text in embedding_by_text]
    vocabulary = {word: i for i, word in enumerate(set().union(*word_sets))}
    has_word = np.zeros((len(word_sets), len(vocabulary)), dtype=np.float32)
    for row, text in zip(has_word, word_sets):
        row[[vocabulary[word] for word in text]] = 1
    overlap = has_word @ has_word.T
    sizes = has_word.sum(axis=1)
    scores = cosine_matrix(
        list(embedding_by_text.values()), list(embedding_by_text.values())
    )
    high_overlap_scores = scores[
        np.triu(2 * overlap > sizes[:, None] + sizes - overlap, 1)
    ]
    assert (
        high_overlap_scores.size == 0
        or high_overlap_scores.mean() > scores[overlap == 0].mean() + 0.5
    )


def load_active_planes(data_dir: str) -> np.ndarray:
    planes = sql_rows(
        data_dir,
        "SELECT weights FROM hyperplanes WHERE plane_no < 10 ORDER BY plane_no",
    )
    return np.array([weights for (weights,) in planes])


def assert_hash_keys(result: DataFrame, data_dir: str) -> None:
    planes = load_active_planes(data_dir)
    for embedding, key in result.select("embedding", "hash_key").collect():
        assert key == "_".join(str(int(bit)) for bit in planes @ embedding > 0)


@check
def embed_posts(result, data_dir):
    posts = sql_rows(
        data_dir,
        "SELECT tweet_id, user_id, text FROM first_lines WHERE text IS NOT NULL",
    )
    assert_rows(result.drop("embedding"), [post[:2] for post in posts])
    texts_df = result.sparkSession.createDataFrame(
        posts, "tweet_id bigint, author string, text string"
    )
    assert_embeddings(result.join(texts_df, "tweet_id"))


@check
def text_index_build(result, data_dir):
    posts = sorted(
        sql_rows(
            data_dir,
            "SELECT line_id, tweet_id, user_id, text FROM first_lines WHERE text NOT NULL",
        )
    )
    entries = collect_sorted(result)
    encode = DEFAULT_ENCODER.load()
    assert [entry[:4] for entry in entries] == [
        (i, *post[:3]) for i, post in enumerate(posts)
    ]
    for entry, post in zip(entries, posts):
        assert np.allclose(entry[-1], encode(pa.array([post[-1]]))[0], atol=1e-6)


@check
def stream_enrich(result, data_dir):
    valid_messages = sql_rows(
        data_dir, "SELECT message_id, tweet_id, user_id, text FROM valid_messages"
    )
    assert_rows(result.drop("embedding", "hash_key"), valid_messages)
    assert_embeddings(result)
    assert_hash_keys(result, data_dir)


@check
def stream_text_similarity(result, data_dir):
    dedup_sql = "SELECT DISTINCT ON (tweet_id) tweet_id, user_id, text FROM valid_messages ORDER BY message_id"
    assert_rows(
        result.select("tweet_id", "user_id", "text"), sql_rows(data_dir, dedup_sql)
    )
    assert_embeddings(result)
    assert_hash_keys(result, data_dir)
    for bucket in group_by_first_column(
        result.select("hash_key", "embedding", "n_pairs", "best_similarity").collect()
    ).values():
        embeddings, n_pairs, best_similarities = zip(*bucket)
        scores = cosine_matrix(embeddings, embeddings) - 3 * np.eye(len(bucket))
        assert set(n_pairs) == {len(bucket) - 1}
        assert list(best_similarities) == (
            pytest.approx(scores.max(axis=1)) if len(bucket) > 1 else [None]
        )


@check
def stream_text_profiles(result, data_dir):
    dedup_sql = "SELECT DISTINCT ON (tweet_id) user_id, text FROM valid_messages ORDER BY message_id"
    texts = group_by_first_column(sql_rows(data_dir, dedup_sql))
    profiles = collect_sorted(result)
    assert [row[:2] for row in profiles] == sorted(
        (user, len(user_texts)) for user, user_texts in texts.items()
    )
    for user, _, profile in profiles:
        assert np.allclose(
            profile,
            DEFAULT_ENCODER.load()(pa.array(texts[user])).mean(axis=0),
            atol=1e-5,
        )


@check
def train_text_encoder(result, data_dir):
    posts_sql = """
        SELECT tweet_id, text, unit,
               CASE WHEN batch_id = max(batch_id) OVER () THEN 'test'
                    WHEN unit NOT NULL THEN 'train' ELSE 'unlabelled' END
        FROM first_lines LEFT JOIN (
            SELECT DISTINCT ON (tweet_id) tweet_id, batch_id, unit
            FROM unit_vectors WHERE user_id NOT NULL AND norm > 0 ORDER BY row_id
        ) USING (tweet_id) WHERE text NOT NULL ORDER BY tweet_id"""
    expected = sql_rows(data_dir, posts_sql)
    rows = collect_sorted(result)
    embedding_by_text = {}
    assert [row[:2] for row in rows] == [(post[0], post[3]) for post in expected]
    for (_, text, *_), (*_, embedding) in zip(expected, rows):
        assert len(embedding) == 384 and np.isfinite(embedding).all()
        assert embedding_by_text.setdefault(text, embedding) == embedding
    examples = group_by_first_column(
        (split, target, row[2]) for (*_, target, split), row in zip(expected, rows)
    )
    if len(examples["train"]) >= MIN_ROWS:
        targets, embeddings = zip(*examples["test"])
        train_mean = np.mean([target for target, _ in examples["train"]], axis=0)
        assert (
            cosine_matrix(targets, embeddings).diagonal().mean()
            >= cosine_matrix(targets, [train_mean]).mean() + 0.35
        )


@check
def recommend_from_text(result, data_dir):
    dedup_sql = "SELECT DISTINCT ON (tweet_id) tweet_id, user_id, text FROM valid_messages ORDER BY message_id"
    encode = DEFAULT_ENCODER.load()
    planes = load_active_planes(data_dir)
    posts = {
        post: (author, encode(pa.array([text]))[0])
        for post, author, text in sql_rows(data_dir, dedup_sql)
    }
    hash_keys = {
        post: tuple(planes @ vector > 0) for post, (_, vector) in posts.items()
    }
    buckets = group_by_first_column((key, post) for post, key in hash_keys.items())
    expected = []
    for user, seed in sql_rows(
        data_dir, "SELECT user_id, seed_tweet_id FROM latest_seeds"
    ):
        if seed in posts and posts[seed][0] != user:
            candidates = [
                posts[post_id]
                for post_id in buckets[hash_keys[seed]]
                if post_id != seed and posts[post_id][0] != user
            ]
            scores = group_by_first_column(
                (author, cosine_matrix([vector], [posts[seed][1]]).item())
                for author, vector in candidates
            )
            top_authors = sorted(
                (-max(values), author) for author, values in scores.items()
            )[:5]
            expected += [
                (user, seed, author, -score, rank)
                for rank, (score, author) in enumerate(top_authors, 1)
            ]
    assert_rows(result, expected)


def assert_percentiles(
    result: DataFrame, values_by_group: dict[object, list], percentiles: list[int]
) -> None:
    actual = group_by_first_column(collect_sorted(result))
    assert actual.keys() == values_by_group.keys()
    for group, rows in actual.items():
        population = np.array(values_by_group[group])
        assert [row[:2] for row in rows] == [
            (percentile, len(population)) for percentile in percentiles
        ]
        for percentile, _, value in rows:
            assert value in population
            assert (
                100 * np.mean(population < value) - 0.5
                <= percentile
                <= 100 * np.mean(population <= value) + 0.5
            )


@check
def similarity_quantiles(result, data_dir):
    scores = group_by_first_column(
        sql_rows(data_dir, "SELECT user_id_1 = user_id_2, similarity FROM sound_pairs")
    )
    assert_percentiles(result, scores, [1, 5, 25, 50, 75, 90, 95, 99])


@check
def stream_latency_quantiles(result, data_dir):
    latency_sql = """SELECT arrived_at::DATE, epoch_us(arrived_at) - epoch_us(sent_at)
                FROM post_messages WHERE sent_at IS NOT NULL"""
    assert_percentiles(
        result, group_by_first_column(sql_rows(data_dir, latency_sql)), [50, 95, 99]
    )


def assert_neighbours(
    result: DataFrame,
    queries: dict,
    corpus: dict,
    k: int,
    recall: float,
    skip_self: bool = True,
) -> None:
    """Assert that (query, rank, neighbour, score) rows form full top-k lists with exact scores and meet `recall`."""
    neighbours_by_query = ranked_lists(result, *result.columns)
    assert neighbours_by_query.keys() <= queries.keys()
    if not queries or not corpus:
        return
    index_by_id = {item_id: i for i, item_id in enumerate(corpus)}
    hits = []
    for query, scores in zip(
        queries, cosine_matrix(list(queries.values()), list(corpus.values()))
    ):
        candidate_scores = (
            np.delete(scores, index_by_id[query])
            if skip_self and query in index_by_id
            else scores
        )
        top_k_scores, actual = (
            np.sort(candidate_scores)[-k:],
            neighbours_by_query[query],
        )
        assert (
            len({item_id for item_id, _ in actual} - ({query} if skip_self else set()))
            == len(actual)
            == len(top_k_scores)
        )
        assert actual == sorted(
            actual, key=lambda neighbour: (-neighbour[1], neighbour[0])
        )
        assert all(
            abs(score - scores[index_by_id[item_id]]) < 1e-9
            for item_id, score in actual
        )
        hits += [score >= top_k_scores[0] for _, score in actual]
    assert not hits or np.mean(hits) >= recall


def nonzero_post_vectors(data_dir: str) -> dict[int, list]:
    return dict(
        sql_rows(
            data_dir,
            "SELECT tweet_id, unit FROM vector_posts WHERE norm > 0 ORDER BY tweet_id",
        )
    )


@check
def knn_search_approx(result, data_dir):
    queries = dict(
        sql_rows(data_dir, "SELECT query_id, unit FROM unit_queries WHERE norm > 0")
    )
    assert_neighbours(
        result,
        queries,
        nonzero_post_vectors(data_dir),
        k=10,
        recall=0.95,
        skip_self=False,
    )


@check
def index_recall(result, data_dir):
    n_queries = len(sql_rows(data_dir, "FROM unit_queries WHERE norm > 0"))
    n_posts = len(nonzero_post_vectors(data_dir))
    widths, n_scores, recalls = zip(*collect_sorted(result))
    assert (
        widths == (2, 8, 32)
        and sorted(n_scores) == list(n_scores)
        and n_scores[-1] <= n_queries * n_posts
    )
    if n_posts >= MIN_ROWS:
        assert recalls[1] >= 0.95 and n_scores[1] <= n_queries * n_posts / 5


@check
def post_neighbours(result, data_dir):
    posts = nonzero_post_vectors(data_dir)
    assert_neighbours(result, posts, posts, k=5, recall=0.9)


@check
def similar_users_approx(result, data_dir):
    profiles = dict(sql_rows(data_dir, "SELECT user_id, profile FROM profiles"))
    assert_neighbours(result, profiles, profiles, k=5, recall=0.9)


@check
def recommend_by_taste(result, data_dir):
    posts = {
        post: np.array(vector)
        for post, vector in sql_rows(
            data_dir, "SELECT tweet_id, unit FROM vector_posts"
        )
    }
    likes = sql_rows(
        data_dir,
        "SELECT DISTINCT user_id, tweet_id FROM like_events WHERE user_id IS NOT NULL",
    )
    liked_vectors = group_by_first_column(
        (user, posts[post]) for user, post in likes if post in posts
    )
    preference_vectors = {
        user: np.mean(vectors, axis=0) for user, vectors in liked_vectors.items()
    }
    profiles = dict(sql_rows(data_dir, "SELECT user_id, profile FROM profiles"))
    assert_neighbours(result, preference_vectors, profiles, k=5, recall=0.9)


@check
def close_pairs(result, data_dir):
    posts = sql_rows(
        data_dir, "SELECT tweet_id, user_id, unit FROM vector_posts ORDER BY tweet_id"
    )
    scores = (
        np.triu(cosine_matrix(*[[vector for _, _, vector in posts]] * 2), 1)
        if posts
        else np.zeros((0, 0))
    )
    expected = {
        (*posts[a][:2], *posts[b][:2], scores[a, b])
        for a, b in np.argwhere(scores >= 0.9)
    }
    actual = collect_sorted(result)
    assert len(set(actual)) == len(actual) >= 0.97 * len(expected)
    assert {pair for pair in expected if pair[-1] == 1} <= set(actual) <= expected


@check
def neighbour_pairs(result, data_dir):
    posts = nonzero_post_vectors(data_dir)
    pairs = collect_sorted(result)
    authors = dict(sql_rows(data_dir, "SELECT tweet_id, user_id FROM vector_posts"))
    assert all(
        a < b and (author_a, author_b) == (authors[a], authors[b])
        for a, author_a, b, author_b, _ in pairs
    )
    assert len(pairs) <= 10 * len(posts)
    top_edges_df = top_per_group(
        to_directed_edges(result),
        ["seed_tweet_id"],
        [F.desc("similarity"), "other_tweet_id"],
        10,
    )
    neighbours_df = top_edges_df.select(
        "seed_tweet_id", "rank", "other_tweet_id", "similarity"
    )
    assert_neighbours(neighbours_df, posts, posts, k=10, recall=0.9)


@check
def author_rank(result, data_dir):
    edges = sql_rows(
        data_dir, "SELECT user_id, author FROM accepted_likes WHERE user_id <> author"
    )
    out_degree = Counter(user for user, _ in edges)
    in_degree = Counter(author for _, author in edges)
    users = out_degree.keys() | in_degree.keys()
    scores = {user: 1 / len(users) for user in users}
    for _ in range(20):
        dangling_mass = sum(
            score for user, score in scores.items() if user not in out_degree
        )
        contributions = {user: dangling_mass / len(users) for user in users}
        for user, author in edges:
            contributions[author] += scores[user] / out_degree[user]
        scores = {
            user: 0.15 / len(users) + 0.85 * contribution
            for user, contribution in contributions.items()
        }
    assert_rows(
        result, [(user, score, in_degree[user]) for user, score in scores.items()]
    )


@check
def author_communities(result, data_dir):
    edges_sql = "SELECT user_id_1, user_id_2 FROM sound_pairs WHERE similarity >= 0.8 AND user_id_1 <> user_id_2"
    directed_edges = {
        edge for pair in sql_rows(data_dir, edges_sql) for edge in (pair, pair[::-1])
    }
    rows = collect_sorted(result)
    adjacency = group_by_first_column(directed_edges)
    community = {user: label for user, label, _ in rows}
    assert len(community) == len(rows) and community.keys() == adjacency.keys()
    members = group_by_first_column((label, user) for user, label in community.items())
    assert all(
        (label, size) == (members[label][0], len(members[label]))
        for _, label, size in rows
    )

    component = {}
    for start in adjacency:
        frontier = [start]
        while frontier:
            if (user := frontier.pop()) not in component:
                component[user] = start
                frontier += adjacency[user]
    assert all(component[user] == component[label] for user, label in community.items())

    if len(rows) >= MIN_ROWS:
        intra_edge_fraction = np.mean(
            [
                community[user] == community[neighbour]
                for user, neighbour in directed_edges
            ]
        )
        degree_fractions = np.array(
            list(Counter(community[user] for user, _ in directed_edges).values())
        ) / len(directed_edges)
        assert intra_edge_fraction - (degree_fractions**2).sum() >= 0.4


@check
def vector_cells(result, data_dir):
    posts = nonzero_post_vectors(data_dir)
    rows = collect_sorted(result)
    assert [row[0] for row in rows] == list(posts)
    if not rows:
        return
    vectors, (_, cells, actual_distances) = np.array(list(posts.values())), zip(*rows)
    cell_ids, assignments = np.unique(cells, return_inverse=True)
    centroids = [
        vectors[assignments == cell].mean(axis=0) for cell in range(len(cell_ids))
    ]
    distances = np.array(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert 0 <= cell_ids[0] and cell_ids[-1] < 64
    assert actual_distances == pytest.approx(
        distances[assignments, np.arange(len(assignments))], abs=1e-6
    )
    assert np.mean(actual_distances <= distances.min(axis=0) + 1e-6) >= 0.95
    if len(rows) >= MIN_ROWS:
        assert (
            len(cell_ids) >= 56
            and np.mean(actual_distances) <= 0.85 * vectors.var(axis=0).sum()
        )


@check
def learned_planes(result, data_dir):
    plane_ids, planes = map(np.array, zip(*collect_sorted(result)))
    assert plane_ids.tolist() == list(range(10)) and planes.shape == (10, 384)
    assert np.isfinite(planes).all() and planes.any(axis=1).all()
    vectors = np.array(
        [vector for (vector,) in sql_rows(data_dir, "SELECT unit FROM vector_posts")]
    )
    if len(vectors) >= 2 * MIN_ROWS:
        is_similar = cosine_matrix(vectors, vectors) >= 0.8
        hash_keys = [
            (vectors @ plane_set.T > 0) @ 2 ** np.arange(10)
            for plane_set in (planes, load_active_planes(data_dir))
        ]
        learned_hits, baseline_hits = (
            is_similar[np.triu(keys[:, None] == keys, 1)] for keys in hash_keys
        )
        assert (
            learned_hits.mean() >= 1.5 * baseline_hits.mean()
            and learned_hits.sum() >= 0.8 * baseline_hits.sum()
        )


@check
def like_model(result, data_dir):
    holdout_views = sql_rows(
        data_dir,
        f"SELECT view_id, liked FROM labelled_views WHERE shown_at >= {CUTOFF}",
    )
    assert_rows(result.drop("probability"), holdout_views)
    views = pd.DataFrame(result.collect(), columns=result.columns)
    assert views.probability.between(0, 1).all()
    if len(views) >= MIN_ROWS:
        n_liked = views.liked.sum()
        roc_auc = (views.probability.rank()[views.liked].mean() - (n_liked + 1) / 2) / (
            len(views) - n_liked
        )
        assert roc_auc >= 0.63
        assert views.probability.mean() == pytest.approx(views.liked.mean(), abs=0.03)


def authors_liked_after_cutoff(data_dir: str) -> set[tuple]:
    return set(
        sql_rows(
            data_dir, f"SELECT user_id, author FROM accepted_likes WHERE ts >= {CUTOFF}"
        )
    )


@check
def rerank_recommendations(result, data_dir):
    candidates_sql = f"""
        SELECT user_id, recommended_user, rank FROM like_offers JOIN (
            SELECT user_id, arg_max(tweet_id, (ts, like_id)) AS seed_tweet_id
            FROM accepted_likes WHERE ts < {CUTOFF} GROUP BY user_id
        ) USING (user_id, seed_tweet_id) WHERE rank <= 20 ORDER BY rank"""
    candidates = group_by_first_column(sql_rows(data_dir, candidates_sql))
    reranked = ranked_lists(result, *result.columns)
    assert reranked.keys() == candidates.keys()
    for user, authors in reranked.items():
        assert (
            len(set(authors) & set(candidates[user]))
            == len(authors)
            == min(5, len(candidates[user]))
        )
    if len(reranked) >= MIN_ROWS:
        holdout_likes = authors_liked_after_cutoff(data_dir)
        hits, baseline_hits = (
            sum(
                (user, author) in holdout_likes
                for user in rankings
                for author, _ in rankings[user][:5]
            )
            for rankings in (reranked, candidates)
        )
        assert hits >= 1.1 * baseline_hits


@check
def collaborative_recommendations(result, data_dir):
    train_sql = f"SELECT DISTINCT user_id, author FROM accepted_likes WHERE ts < {CUTOFF} AND user_id <> author"
    train_likes = sql_rows(data_dir, train_sql)
    liked_authors = group_by_first_column(train_likes)
    liker_counts = Counter(author for _, author in train_likes)
    rankings, popular_authors, baseline = (
        ranked_lists(result, *result.columns),
        [author for author, _ in liker_counts.most_common()],
        [],
    )
    assert rankings.keys() <= liked_authors.keys()
    for user, authors in liked_authors.items():
        excluded = {user, *authors}
        most_liked = [
            author
            for author in popular_authors[: len(excluded) + 5]
            if author not in excluded
        ][:5]
        names, scores = [name for name, _ in rankings[user]], [
            score for _, score in rankings[user]
        ]
        assert (
            len({name for name in names if name in liker_counts} - excluded)
            == len(names)
            == len(most_liked)
        )
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
        baseline += [(user, author) for author in most_liked]
    if len(liked_authors) >= MIN_ROWS:
        holdout_likes = authors_liked_after_cutoff(data_dir)
        recommended = [(user, name) for user in rankings for name, _ in rankings[user]]
        assert len(holdout_likes.intersection(recommended)) >= 1.2 * len(
            holdout_likes.intersection(baseline)
        )
        assert len({author for _, author in recommended}) >= 10 * len(
            {author for _, author in baseline}
        )

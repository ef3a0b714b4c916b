"""The commands, chained as a user would. All posts are made up for the test."""

from datetime import datetime

import pytest

from postkin.cli import main
from postkin.schemas import LIKE, REQUEST, TABLES
from postkin.sources.bucket_table import BucketTable
from postkin.sources.post_log import PostLog
from postkin.streaming.profiles import ProfileUpdater
from tests.support import assert_rows, collect_sorted

EXPORT = """Username,Text,Reposts,Likes,Posted
ann,"  tea, rain and books ",0,0,today
bob,"books and rain TEA,",0,0,today
cat,something else entirely,0,0,today
"""


def test_export_to_recommendations_end_to_end(spark, folder, tmp_path, capsys):
    def run_command(command: str) -> None:
        main(command.replace("@", f"{folder}/").split(), spark)

    def run_and_read(command: str, output_name: str):
        run_command(f"{command} --result @{output_name}")
        return spark.read.parquet((folder / output_name).path)

    (tmp_path / "export.csv").write_text(EXPORT)
    run_command("publish --export @export.csv --log @log --topic-folder @topic")
    spark.sql("CREATE SCHEMA served LOCATION :folder", {"folder": f"{folder}/sql"})
    run_command(
        "similarity-service --topic-folder @topic --store @store --sql-table served.similarities --once"
    )
    run_command("compact --store @store")

    post_id = dict(
        collect_sorted(PostLog(folder / "log").read(), "user_id", "tweet_id")
    )["ann"]
    spark.createDataFrame(
        [(1, "cat", post_id, datetime(2025, 3, 3))], LIKE
    ).write.parquet(f"{folder}/likes")
    spark.createDataFrame(
        [(1, "cat", post_id, None, datetime(2025, 3, 3))], REQUEST
    ).write.parquet(f"{folder}/requests")
    hashed_df = BucketTable(folder / "store/buckets").read()
    hashed_df.selectExpr("*", "tweet_id AS row_id").write.parquet(f"{folder}/vectors")

    pair_args = "--similarities @store/similarities"
    like_args = "--log @log --likes @likes"
    for command in (
        f"recommend-for-requests {pair_args} --requests @requests",
        f"recommend-from-likes {pair_args} {like_args}",
        f"recommend-from-vectors {like_args} --vectors @vectors --planes @store/buckets/version=1/planes",
    ):
        assert_rows(
            run_and_read(command, command.split()[0]).select(
                "user_id", "recommended_user", "score"
            ),
            [("cat", "bob", 1.0)],
        )
    pages_df = run_and_read(f"home-pages {pair_args} {like_args}", "pages").selectExpr(
        "user_id", "recommended", "size(feed)"
    )
    assert_rows(pages_df, [("ann", [], 2), ("bob", [], 2), ("cat", ["bob"], 1)])

    capsys.readouterr()
    run_command(
        f"recommend-for-post --sql-table served.similarities --post {post_id} --user cat"
    )
    assert "bob" in capsys.readouterr().out

    run_command(f"build-serving-table {pair_args} --serving @serving")
    assert_rows(
        run_and_read("serve --serving @serving --requests @requests", "served"),
        [(1, ["bob"])],
    )
    assert_rows(
        run_and_read(
            f"serve --serving @serving --post {post_id} --user cat", "served_one"
        ),
        [("bob", 1.0, 1)],
    )

    post_log_df = spark.createDataFrame(
        [(1, post_id, "ann", "", datetime(2025, 3, 3))], TABLES["post_log"]
    )
    post_log_df.write.parquet(f"{folder}/logged")
    run_command("expire --store @store --post-log @logged --before 2025-03-04")
    assert_rows(
        BucketTable(folder / "store/buckets").read().select("user_id"),
        [("bob",), ("cat",)],
    )


def test_crlf_export_preserves_embedded_newlines_and_works_with_trained_encoder(
    spark, awkward, folder, tmp_path
):
    csv_text = 'Username,Text,Reposts,Likes,Posted\r\nann,"a\r\nb\nc\rd",0,0,today\r\n\r\nbob,two fields\r\n'
    (tmp_path / "export.csv").write_bytes(csv_text.encode())
    for command in (
        "publish --export @export.csv --log @log --topic-folder @topic",
        f"run train_text_encoder --data {awkward} --set out=@encoder",
        "profile-service --topic-folder @topic --profiles @profiles --encoder @encoder --once",
    ):
        main(command.replace("@", f"{folder}/").split(), spark)
    posts_df = PostLog(folder / "log").read().select("user_id", "text")
    assert_rows(posts_df, [("ann", "a\r\nb\nc\rd"), ("bob", "two fields")])
    assert_rows(
        ProfileUpdater(folder / "profiles").result().drop("profile"),
        [("ann", 1), ("bob", 1)],
    )


def test_searches_persisted_index_without_rebuilding(spark, awkward, folder):
    main(
        ["run", "vector_index_append", "--data", awkward, "--set", f"out={folder}"],
        spark,
    )
    query_path = f"{awkward}/search_vectors.parquet"
    main(
        [
            "search-index",
            "--index",
            f"{folder}/index",
            "--queries",
            query_path,
            "--result",
            f"{folder}/hits",
        ],
        spark,
    )
    assert_rows(
        spark.read.parquet(f"{folder}/hits").selectExpr("max(rank)", "min(distance)"),
        [(5, 0.0)],
    )


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert "recommend_from_likes" in capsys.readouterr().out

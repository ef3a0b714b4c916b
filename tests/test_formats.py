"""Texts, messages, exports, the log and the topic. All posts and broken inputs are made up for the tests."""

import csv
import json
import random
from datetime import datetime
from itertools import count, islice

import pytest

from postkin.operators.messages import decode_messages, encode_posts
from postkin.operators.posts import clean_text
from postkin.schemas import MESSAGE, POST
from postkin.sources.csv_export import EXPORT_COLUMNS, read_export
from postkin.sources.folders import no_rows
from postkin.sources.post_log import PostLog
from postkin.sources.publisher import publish
from postkin.sources.topic import FolderTopic, kafka_messages
from tests.support import SMALL_BATCH_SETTINGS, assert_rows, collect_sorted, settings

VALID_MESSAGE = b'{"tweet_id": 1, "user_id": "a", "text": "x"}'


def test_clean_text_trims_only_whitespace(spark):
    texts = ["\ta\n", " \u3000b\x1c\x85", "\u200bc", "d  d", "  ", "", None]
    cleaned_df = clean_text(
        spark.createDataFrame([(text,) for text in texts], "text string")
    )
    assert_rows(cleaned_df, [("a",), ("b",), ("\u200bc",), ("d  d",)])


def test_decode_messages_requires_single_strict_json_object(spark):
    expected_statuses = {
        b" \n" + VALID_MESSAGE + b"\r\n": "ok",
        VALID_MESSAGE + VALID_MESSAGE: "unreadable",
        VALID_MESSAGE + b"," + VALID_MESSAGE: "unreadable",
        VALID_MESSAGE + b"]": "unreadable",
        VALID_MESSAGE + b',{"text": 0}]': "unreadable",
        VALID_MESSAGE[:-1]: "unreadable",
        VALID_MESSAGE[:-1] + b",}": "unreadable",
        VALID_MESSAGE.replace(b'"', b"'"): "unreadable",
        VALID_MESSAGE.replace(b'"x"', b"NaN"): "unreadable",
        VALID_MESSAGE.replace(b"1", b"01"): "unreadable",
        VALID_MESSAGE.decode().encode("utf-16"): "unreadable",
        VALID_MESSAGE.replace(b"1", b"1e3"): "bad_id",
        VALID_MESSAGE.replace(b"1", b"true"): "bad_id",
        VALID_MESSAGE.replace(b"1", b"[1]"): "bad_id",
        VALID_MESSAGE.replace(b"1", b"9" * 50): "bad_id",
        b'{"tweet_id": 1}': "no_user",
        b'{"tweet_id": 1, "user_id": ""}': "no_text",
    }
    decoded_df = decode_messages(
        spark.createDataFrame([(value,) for value in expected_statuses], "value binary")
    )
    assert dict(collect_sorted(decoded_df, "value", "status")) == expected_statuses


def test_encode_posts_preserves_null_fields(spark):
    (value,) = encode_posts(
        spark.createDataFrame([(2**63 - 1, "é", None)], POST)
    ).first()
    assert json.loads(value) == {"tweet_id": 2**63 - 1, "user_id": "é", "text": None}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_export_fields_round_trip(folder, tmp_path, quoting, line_end):
    rng, tokens = random.Random(0), [
        '"',
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "\\",
        "#",
        "\0",
        "\u2028",
        "é",
        "null",
    ]
    fields = ("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in count())
    records = [list(islice(fields, rng.randint(2, 7))) for _ in range(3000)]
    with open(tmp_path / "export.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, quoting=quoting, lineterminator=line_end).writerows(
            [EXPORT_COLUMNS, *records]
        )
    export_df = read_export(folder).orderBy("record_id").select("user_id", "text")
    expected = [[field or None for field in record[:2]] for record in records]
    assert [list(row) for row in export_df.collect()] == expected


def test_read_export_splits_single_file_across_partitions_and_preserves_order(
    spark, folder, tmp_path
):
    records = [f'user{i},"text\r\n{i}"' for i in range(200)]
    (tmp_path / "export.csv").write_bytes(
        "\r\n\r\n".join([",".join(EXPORT_COLUMNS), *records]).encode()
    )
    with settings(spark, SMALL_BATCH_SETTINGS):
        rows = collect_sorted(
            read_export(folder).selectExpr(
                "record_id.place", "text", "spark_partition_id()"
            )
        )
    assert [row[:2] for row in rows] == [(i, f"text\r\n{i}") for i in range(200)]
    assert len({partition_id for _, _, partition_id in rows}) > 1


def test_read_export_rejects_mismatched_header(folder, tmp_path):
    (tmp_path / "export.csv").write_text(
        "Text,Username,Reposts,Likes,Posted\nhello,ann,0,0,today\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform|FAILED_READ_FILE"):
        read_export(folder).collect()
    reordered_df = read_export(
        folder, ["Text", "Username", "Reposts", "Likes", "Posted"]
    )
    assert_rows(reordered_df.drop("record_id"), [("ann", "hello")])


def test_post_log_line_ids_follow_write_order(spark, folder):
    log = PostLog(folder / "log")
    posts_df = spark.range(600).selectExpr(
        "id AS tweet_id", "'ann' AS user_id", "'hi' AS text"
    )
    assert (
        log.read().columns == ["line_id", "tweet_id", "user_id", "text"]
        and log.read().isEmpty()
    )
    with settings(
        spark, SMALL_BATCH_SETTINGS | {"spark.sql.files.maxPartitionBytes": 900}
    ):
        log.append(posts_df.filter("tweet_id < 200").orderBy("tweet_id"), number=9)
        log.append(posts_df.filter("tweet_id >= 200").orderBy("tweet_id"))
        log.append(posts_df, number=10)
        assert [
            post_id for _, post_id in collect_sorted(log.read(), "line_id", "tweet_id")
        ] == list(range(600))


def test_post_log_reads_single_external_file(folder, tmp_path):
    (tmp_path / "feed.jsonl").write_bytes(
        VALID_MESSAGE.replace(b"1", b"2") + b"\n" + VALID_MESSAGE + b"\n"
    )
    assert [
        post_id
        for _, post_id in collect_sorted(
            PostLog(folder / "feed.jsonl").read(), "line_id", "tweet_id"
        )
    ] == [2, 1]


def test_repeated_publish_keeps_ids_increasing_and_topic_and_log_in_sync(spark, folder):
    rows = [
        (1, "ann", " hello "),
        (2, None, "no author"),
        (3, "bob", None),
        (4, "bob", " "),
        (5, "bob", "bye"),
    ]
    records_df = spark.createDataFrame(
        rows, "record_id bigint, user_id string, text string"
    )
    topic = FolderTopic(folder / "topic")
    log = PostLog(folder / "log")
    log.append(spark.createDataFrame([(2**62, "cat", "ahead of the clock")], POST))
    for _ in range(2):
        publish(records_df, topic, log, folder / "rejects")

    expected = [
        (2**62 + n, *post)
        for n, post in enumerate([("ann", "hello"), ("bob", "bye")] * 2, 1)
    ]
    messages = collect_sorted(
        decode_messages(topic.read()), "message_id", "tweet_id", "user_id", "text"
    )
    assert [message[1:] for message in messages] == expected
    assert_rows(log.read().filter("user_id != 'cat'").drop("line_id"), expected)
    assert_rows(
        spark.read.parquet((folder / "rejects").path).select("status"),
        [("no_author",), ("no_text",)],
    )


def test_converts_kafka_records_to_messages_with_utc_timestamps(spark):
    records_df = spark.sql(
        """SELECT *, X'01' AS value, TIMESTAMP '2025-03-09 02:30:00Z' AS timestamp
           FROM VALUES (0, 5L, 0), (1, 5L, 1), (0, 6L, 0) AS records(partition, offset, timestampType)"""
    )
    messages_df = kafka_messages(records_df)
    first, other_partition, second = messages_df.collect()
    assert messages_df.dtypes == no_rows(spark, MESSAGE).dtypes
    assert first.message_id < other_partition.message_id < second.message_id
    assert (
        first.sent_at == other_partition.arrived_at == datetime(2025, 3, 9, 2, 30)
        and other_partition.sent_at is None
    )

"""Content similarity and who-to-follow recommendations, from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from postkin.functions.encoders import DEFAULT_ENCODER, Encoder, SentenceEncoder
from postkin.functions.times import timestamp_literal
from postkin.models.text_encoder import LearnedEncoder
from postkin.operators import pages, recommend
from postkin.operators.likes import get_current_seeds
from postkin.operators.posts import deduplicate_log
from postkin.operators.vectors import get_invalid_vectors, deduplicate_vectors
from postkin.plans import all_jobs
from postkin.schemas import KEY_BITS, LIKE, REQUEST, TABLES, VECTOR
from postkin.session import build_session
from postkin.sources import publisher
from postkin.sources.csv_export import EXPORT_COLUMNS, read_export
from postkin.sources.folders import Folder, output_folder
from postkin.sources.planes import read_planes
from postkin.sources.post_log import PostLog
from postkin.sources.serving_table import ServingTable
from postkin.sources.similarities import read_similarities, read_sql_table
from postkin.sources.similarity_store import SimilarityStore
from postkin.sources.tables import quarantine_rows
from postkin.sources.topic import FolderTopic, KafkaTopic, Topic
from postkin.sources.vector_indexes import FlatIndex
from postkin.streaming.job import MicroBatchJob, run_available_now
from postkin.streaming.profiles import TextProfileUpdater
from postkin.streaming.similarity import TextSimilarity

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_PATH_ARG_HELP = {
    "data": "folder with one <table>.parquet per input table",
    "export": "CSV file, or folder of CSV files",
    "index": "folder of a stored flat index",
    "likes": "Parquet table of like events",
    "log": "JSON-lines post log",
    "planes": "Parquet table of hash planes",
    "post-log": "Parquet table of logged posts, with the times of logging",
    "profiles": "folder of the profile tables",
    "queries": "Parquet table of search vectors",
    "serving": "folder of the serving table",
    "store": "folder of the bucket and similarity tables",
    "vectors": "Parquet table of encoder output",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.command(spark or build_session(), args)
    if result is not None and args.result:
        result.write.parquet(args.result)
    elif result is not None:
        result.show(args.show, truncate=80)


def publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn a CSV export into posts, on the topic and in the log."""
    records = read_export(Folder(spark, args.export), args.header.split(","))
    return publisher.publish(
        records,
        _topic(spark, args),
        PostLog(Folder(spark, args.log)),
        _get_rejects_folder(spark, args),
    )


def similarity_service(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow the topic and keep the bucket and similarity tables current."""
    encoder = _encoder(spark, args)
    planes = _planes(spark, args) if args.planes else None
    shape = (args.bits, encoder.dimension)
    store = SimilarityStore(
        Folder(spark, args.store), planes, args.scope, shape, args.sql_table
    )
    _run_topic_stream(spark, args, TextSimilarity(store, encoder))


def profile_service(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow the topic and keep every author's profile current."""
    _run_topic_stream(
        spark,
        args,
        TextProfileUpdater(Folder(spark, args.profiles), _encoder(spark, args)),
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the tables of a stopped similarity service into few files."""
    store = SimilarityStore(_require_existing_folder(spark, args.store))
    store.buckets.compact()
    store.pairs.compact()


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the old posts of a stopped similarity service, and their pairs, to its archives."""
    logged = deduplicate_log(
        spark.read.schema(TABLES["post_log"]).parquet(args.post_log)
    )
    SimilarityStore(_require_existing_folder(spark, args.store)).expire(
        logged.filter(logged["logged_at"] < timestamp_literal(args.before))
    )


def search_index(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The nearest entries of a stored flat index, with their posts."""
    index = FlatIndex(_require_existing_folder(spark, args.index))
    return index.with_posts(
        index.search(
            spark.read.schema(TABLES["search_vectors"]).parquet(args.queries), args.k
        )
    )


def build_serving_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store every post's ranked authors, so that a request becomes a lookup."""
    ServingTable(Folder(spark, args.serving)).build(_read_pairs(spark, args))


def serve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer one request, or a table of requests, from the serving table."""
    table = ServingTable(_require_existing_folder(spark, args.serving))
    if args.requests:
        return table.answer(spark.read.schema(REQUEST).parquet(args.requests))
    if args.user is None:
        raise SystemExit("--post needs --user")
    return table.answer_one(args.post, args.user, args.top_k)


def recommend_for_post(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Authors to follow for one user and one post."""
    return recommend.recommend_for_post(
        _read_pairs(spark, args), args.post, args.user, args.top_k
    )


def recommend_for_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Authors to follow for a table of requests."""
    requests = spark.read.schema(REQUEST).parquet(args.requests)
    quarantine_rows(
        recommend.get_invalid_requests(requests), _get_rejects_folder(spark, args)
    )
    return recommend.recommend_for_requests(requests, _read_pairs(spark, args))


def recommend_from_likes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Authors to follow for all users, from their latest likes and the similarity table."""
    seeds = get_current_seeds(_read_likes(spark, args), _log(spark, args))
    return recommend.recommend_for_seeds(seeds, _read_pairs(spark, args), args.top_k)


def recommend_from_vectors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Authors to follow for all users, from their latest likes and the post vectors."""
    delivered = spark.read.schema(VECTOR).parquet(args.vectors)
    planes = _planes(spark, args)
    quarantine_rows(get_invalid_vectors(delivered), _get_rejects_folder(spark, args))
    seeds = get_current_seeds(_read_likes(spark, args), _log(spark, args))
    return recommend.recommend_from_posts(
        seeds, deduplicate_vectors(delivered), planes, args.top_k
    )


def home_pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Every user's page: timeline size, latest like, authors to follow and feed."""
    return pages.build_home_pages(
        _log(spark, args), _read_likes(spark, args), _read_pairs(spark, args), args.seed
    )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any job over a data folder."""
    return all_jobs()[args.job](spark, args.data, **dict(args.set))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postkin", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    result, topic, pairs, rejects, top_k, bits = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    result.add_argument(
        "--result", metavar="PATH", help="write a new Parquet table instead of printing"
    )
    result.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to print (default: %(default)s)",
    )
    transport = topic.add_mutually_exclusive_group(required=True)
    transport.add_argument(
        "--topic-folder", metavar="PATH", help="folder that stands in for the topic"
    )
    transport.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    topic.add_argument(
        "--topic", default=KafkaTopic.name, help="Kafka topic (default: %(default)s)"
    )
    source = pairs.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--similarities",
        metavar="PATH",
        help="similarity table, such as <store>/similarities",
    )
    source.add_argument(
        "--sql-table", metavar="NAME", help="similarity table in the SQL catalog"
    )
    rejects.add_argument(
        "--rejects",
        metavar="PATH",
        help="table for unusable rows (default: in the shared folder)",
    )
    top_k.add_argument(
        "--top-k",
        type=int,
        default=recommend.DEFAULT_TOP_K,
        help="authors (default: %(default)s)",
    )
    bits.add_argument(
        "--bits",
        type=int,
        default=KEY_BITS,
        help="planes per bucket key (default: %(default)s)",
    )

    following = argparse.ArgumentParser(add_help=False, parents=[topic])
    following.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    model = following.add_mutually_exclusive_group()
    model.add_argument(
        "--model",
        help="sentence-transformers model of 384 dimensions (default: word hashing)",
    )
    model.add_argument(
        "--encoder",
        metavar="PATH",
        help="encoder that the job train_text_encoder has stored",
    )

    def add(
        command: Command, paths: Sequence[str], *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=options
        )
        added.set_defaults(command=command)
        for path in paths:
            added.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATH_ARG_HELP[path]
            )
        return added

    publishing = add(publish, ["export", "log"], topic, rejects, result)
    publishing.add_argument(
        "--header",
        default=",".join(EXPORT_COLUMNS),
        help="expected header (default: %(default)s)",
    )

    service = add(similarity_service, ["store"], following, bits)
    service.add_argument(
        "--planes",
        metavar="PATH",
        help="hash planes (default: the store's own, drawn on first use)",
    )
    service.add_argument(
        "--scope",
        choices=["bucket", "touched"],
        default="bucket",
        help="earlier posts to pair with",
    )
    service.add_argument(
        "--sql-table",
        metavar="NAME",
        help="catalog table to which new pairs are also appended",
    )

    add(profile_service, ["profiles"], following)
    add(compact, ["store"])

    expiring = add(expire, ["store", "post-log"])
    expiring.add_argument(
        "--before",
        required=True,
        metavar="TIME",
        help="posts logged before this expire",
    )

    searching = add(search_index, ["index", "queries"], result)
    searching.add_argument(
        "-k", type=int, default=5, help="entries per query (default: %(default)s)"
    )

    add(build_serving_table, ["serving"], pairs)
    serving = add(serve, ["serving"], top_k, result)
    asked = serving.add_mutually_exclusive_group(required=True)
    asked.add_argument("--requests", metavar="PATH", help="Parquet table of requests")
    asked.add_argument("--post", type=int, help="id of the post to start from")
    serving.add_argument("--user", help="the user who asks")

    single = add(recommend_for_post, [], pairs, top_k, result)
    single.add_argument(
        "--post", type=int, required=True, help="id of the post to start from"
    )
    single.add_argument("--user", required=True, help="the user who asks")

    batch = add(recommend_for_requests, [], pairs, rejects, result)
    batch.add_argument(
        "--requests", required=True, metavar="PATH", help="Parquet table of requests"
    )

    add(recommend_from_likes, ["log", "likes"], pairs, top_k, result)
    add(
        recommend_from_vectors,
        ["log", "likes", "vectors", "planes"],
        bits,
        top_k,
        rejects,
        result,
    )

    home = add(home_pages, ["log", "likes"], pairs, result)
    home.add_argument(
        "--seed", type=int, default=0, help="another seed draws other feeds"
    )

    any_job = add(run, ["data"], result)
    any_job.add_argument("job", choices=all_jobs(), metavar="JOB")
    any_job.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    any_job.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in all_jobs().items()
    )
    any_job.epilog = "jobs:\n" + "\n".join(summaries)
    return parser


def _parameter(text: str) -> tuple[str, object]:
    """A name and its value, which is a number if it looks like one."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _require_existing_folder(spark: SparkSession, path: str) -> Folder:
    folder = Folder(spark, path)
    if not folder.exists():
        raise SystemExit(f"there is nothing at {folder}")
    return folder


def _encoder(spark: SparkSession, args: argparse.Namespace) -> Encoder:
    if args.encoder:
        return LearnedEncoder.read(Folder(spark, args.encoder))
    return SentenceEncoder(args.model) if args.model else DEFAULT_ENCODER


def _run_topic_stream(
    spark: SparkSession, args: argparse.Namespace, job: MicroBatchJob
) -> None:
    writer = job.writer(_topic(spark, args).stream())
    if args.once:
        run_available_now(writer)
    else:
        writer.start().awaitTermination()


def _topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    return (
        KafkaTopic(spark, args.kafka, args.topic)
        if args.kafka
        else FolderTopic(Folder(spark, args.topic_folder))
    )


def _get_rejects_folder(spark: SparkSession, args: argparse.Namespace) -> Folder:
    return output_folder(spark, args.rejects, "rejects")


def _planes(spark: SparkSession, args: argparse.Namespace) -> np.ndarray:
    return read_planes(Folder(spark, args.planes))[: args.bits]


def _log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return PostLog(Folder(spark, args.log)).read()


def _read_likes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(LIKE).parquet(args.likes)


def _read_pairs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.sql_table:
        return read_sql_table(spark, args.sql_table)
    return read_similarities(Folder(spark, args.similarities))

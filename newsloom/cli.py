"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from newsloom.functions.text import select_text_column, plain_words
from newsloom.operators.classifiers import CategoryClassifier
from newsloom.operators.cleaning import N_MAIN_CATEGORIES
from newsloom.operators.cluster_choice import K_RANGE
from newsloom.operators.density import MIN_NEIGHBOURS, RADIUS
from newsloom.operators.explain import N_KEYWORDS
from newsloom.operators.kmeans import N_CLUSTERS, Centres
from newsloom.operators.points import filter_valid_points
from newsloom.operators.tfidf import Vocabulary
from newsloom.plans import density_tuning, training
from newsloom.plans.article_store import ArticleStore
from newsloom.plans.chat_replay import run_chat_replay
from newsloom.plans.clustering import read_texts, run_clustering
from newsloom.plans.features import run_features
from newsloom.plans.feed_chain import run_feed_chain
from newsloom.plans.feed_loading import run_feed_loading
from newsloom.plans.new_articles import run_placement
from newsloom.plans.preparation import run_preparation
from newsloom.plans.reader_interests import ReaderInterests
from newsloom.queries import inputs
from newsloom.queries.catalog import all_queries
from newsloom.session import build_session
from newsloom.sources.folder import JobFolder
from newsloom.sources.json_files import read_feed
from newsloom.sources.tables import read_table, read_table_stream
from newsloom.streaming import articles, chat, totals
from newsloom.streaming.job import StreamJob

RECIPES = {"weighted": training.WEIGHTED, "oversampled": training.OVERSAMPLED}
STREAM_SOURCES = {
    "distinct-articles": "articles",
    "clean-feed": "feed_lines",
    "categorize-feed": "feed_lines",
    "cluster-totals": "article_vectors",
    "article-ratings": "ratings",
    "interests": "chat_messages",
    "card-counts": "chat_messages",
}
_PATH_HELP = {
    "input": "JSON files, or a folder of them",
    "output": "the folder for the job's tables, models and reports",
    "tables": "the folder with the site's Parquet tables, stop_words and word_forms among them",
    "corpus": "the corpus.csv of the preparation job",
    "features": "a table of article_id and features, such as the feature job's svd_features",
    "articles": "a corpus.csv, or a Parquet table of articles",
    "models": "the feature job's output folder, which holds the vocabulary",
    "centres": "the clustering job's output folder, which holds the centres of the svd_features",
}


def load_feed(spark: SparkSession, args: Namespace) -> None:
    """Load delivered JSON files into a table of records."""
    run_feed_loading(spark, args.input, args.output, args.strict)


def merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Merge delivered JSON lines into the article store, which starts from the archive."""
    store = ArticleStore(JobFolder(spark, args.output))
    store.start_from(read_table(spark, args.tables, "articles"))
    store.merge(read_feed(spark, args.input))


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Turn raw articles into a cleaned corpus."""
    lexicon = inputs.load_cleaning_lexicon(spark, args.tables)
    options = args.sample_size, args.categories, args.content_column, args.title_column
    run_preparation(spark, args.input, args.output, lexicon, *options)


def features(spark: SparkSession, args: Namespace) -> None:
    """Turn a corpus into feature tables and save their models."""
    run_features(
        spark, args.corpus, args.output, inputs.load_stop_words(spark, args.tables)
    )


def cluster(spark: SparkSession, args: Namespace) -> None:
    """Group articles by k-means, density and topic, and explain the groups."""
    stop_words = inputs.load_stop_words(spark, args.tables, "cleaning")
    ks = range(args.min_k, args.max_k + 1)
    options = ks, args.radius, args.min_neighbours, args.keywords
    run_clustering(
        spark,
        args.features,
        args.articles,
        args.models,
        args.output,
        stop_words,
        *options,
    )


def tune_density(spark: SparkSession, args: Namespace) -> None:
    """Compare density clusterings under several radii and minimum sizes."""
    texts = read_texts(spark, args.articles)
    points = filter_valid_points(spark.read.parquet(args.features))
    documents = texts.withColumn(
        "terms", plain_words(select_text_column(texts.columns))
    )
    options = (
        Vocabulary.load(JobFolder(spark, args.models)),
        args.radii,
        args.min_neighbours,
        args.keywords,
    )
    density_tuning.run_density_tuning(
        JobFolder(spark, args.output), points, documents, *options
    ).show()


def place(spark: SparkSession, args: Namespace) -> None:
    """Give new articles features and a cluster with saved models."""
    lexicon = inputs.load_cleaning_lexicon(spark, args.tables)
    run_placement(spark, args.input, args.models, args.centres, args.output, lexicon)


def chain(spark: SparkSession, args: Namespace) -> None:
    """Run preparation, features and k-means in one go; run it again to resume."""
    lexicon = inputs.load_cleaning_lexicon(spark, args.tables)
    stop_words = inputs.load_stop_words(spark, args.tables)
    run_feed_chain(spark, args.input, args.output, lexicon, stop_words, args.clusters)


def train(spark: SparkSession, args: Namespace) -> None:
    """Compare category classifiers, and fit the rating model if ratings are given."""
    rating_log = spark.read.parquet(args.ratings) if args.ratings else None
    stop_words = inputs.load_stop_words(spark, args.tables)
    recipe = RECIPES[args.recipe]
    scores = training.run_training(
        spark, args.input, args.output, stop_words, rating_log, recipe, args.sample_size
    )
    scores.show(truncate=False)


def replay_chat(spark: SparkSession, args: Namespace) -> None:
    """Replay the chat log into turns, histories and interests."""
    run_chat_replay(spark, args.tables, args.output)


def reader_interests(spark: SparkSession, args: Namespace) -> None:
    """Fold one numbered batch of the chat log into the readers' lasting profiles."""
    messages = read_table(spark, args.tables, "chat_messages")
    ReaderInterests(JobFolder(spark, args.output)).apply(messages, args.batch)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job; run it again with the same output to resume."""
    _build_stream_job(spark, args).start(args.interval).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query and write its result as a Parquet table of that name."""
    JobFolder(spark, args.output).write_table(
        args.name, all_queries()[args.name](spark, args.tables)
    )


RESUMABLE_JOBS = (merge_feed, chain, reader_interests, stream)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="newsloom", description="News mining on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(job: Callable, *paths: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job, publish=False)
        for path in (*paths, "output"):
            options.add_argument(f"--{path}", required=True, help=_PATH_HELP[path])
        if job not in RESUMABLE_JOBS:
            options.add_argument(
                "--publish",
                action="store_true",
                help="add a new run to the output folder",
            )
        return options

    command(merge_feed, "input", "tables")
    command(features, "corpus", "tables")
    command(place, "input", "models", "centres", "tables")
    command(replay_chat, "tables")

    options = command(load_feed, "input")
    options.add_argument(
        "--strict", action="store_true", help="reject a file for one bad line"
    )
    options = command(prepare, "input", "tables")
    options.add_argument(
        "--sample-size", type=int, help="prepare only so many articles"
    )
    options.add_argument(
        "--categories",
        type=int,
        default=N_MAIN_CATEGORIES,
        help="keep so many categories",
    )
    options.add_argument(
        "--content-column", default="short_description", help="the field with the text"
    )
    options.add_argument(
        "--title-column", default="headline", help="the field with the title"
    )
    options = command(cluster, "features", "articles", "models", "tables")
    options.add_argument(
        "--min-k", type=int, default=K_RANGE[0], help="fewest clusters to try"
    )
    options.add_argument(
        "--max-k", type=int, default=K_RANGE[-1], help="most clusters to try"
    )
    options.add_argument(
        "--radius",
        type=float,
        default=RADIUS,
        help="how far density neighbours may lie",
    )
    options.add_argument(
        "--min-neighbours",
        type=int,
        default=MIN_NEIGHBOURS,
        help="neighbours of a core point",
    )
    options.add_argument(
        "--keywords", type=int, default=N_KEYWORDS, help="keywords per group"
    )
    options = command(tune_density, "features", "articles", "models")
    options.add_argument("--radii", type=float, nargs="+", default=density_tuning.RADII)
    options.add_argument(
        "--min-neighbours", type=int, nargs="+", default=density_tuning.MINIMUMS
    )
    options.add_argument(
        "--keywords", type=int, default=N_KEYWORDS, help="keywords per cluster"
    )
    options = command(chain, "input", "tables")
    options.add_argument("--clusters", type=int, default=N_CLUSTERS)
    options = command(train, "input", "tables")
    options.add_argument("--ratings", help="a Parquet table of ratings")
    options.add_argument("--recipe", choices=RECIPES, default="weighted")
    options.add_argument(
        "--sample-size", type=int, help="train on only so many articles"
    )
    options = command(reader_interests, "tables")
    options.add_argument(
        "--batch", type=int, required=True, help="the batch's number, from 0"
    )
    options = command(stream, "tables")
    options.add_argument("name", choices=STREAM_SOURCES)
    options.add_argument(
        "--model", help="the folder with the saved classifier or centres"
    )
    options.add_argument(
        "--interval", help="such as '1 minute'; by default catch up and stop"
    )
    options = command(query, "tables")
    options.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("newsloom").setLevel(logging.INFO)
    spark = build_session(f"newsloom {args.job.__name__}")
    output = JobFolder(spark, args.output)
    if args.publish:
        with output.publishing() as run:
            args.output = run.root
            args.job(spark, args)
    elif args.job in (*RESUMABLE_JOBS, query) or not output.names():
        args.job(spark, args)
    else:
        raise SystemExit(
            f"{args.output} is not empty; name a new output folder, or pass --publish."
        )


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    rows = read_table_stream(spark, args.tables, STREAM_SOURCES[args.name])
    folder = JobFolder(spark, args.output)
    model = JobFolder(spark, args.model or args.output)
    match args.name:
        case "distinct-articles":
            return articles.distinct_articles(rows, folder)
        case "clean-feed":
            return articles.build_feed_cleaning_job(
                rows, inputs.load_cleaning_lexicon(spark, args.tables), folder
            )
        case "categorize-feed":
            stop_words = inputs.load_stop_words(spark, args.tables)
            return articles.build_feed_categorization_job(
                rows, CategoryClassifier.load(model), stop_words, folder
            )
        case "cluster-totals":
            return totals.cluster_totals(rows, Centres.load(model), folder)
        case "article-ratings":
            return totals.article_ratings(rows, folder)
        case "interests":
            return chat.interest_profiles(rows, folder)
        case _:
            return chat.card_counts(
                rows, read_table(spark, args.tables, "news_cards"), folder
            )

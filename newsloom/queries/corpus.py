"""Queries for loading, profiling and preparing articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.vectors import DIMENSIONS
from newsloom.operators import cleaning, corpus, feed, lexicon, profiling
from newsloom.operators.points import check_alignment
from newsloom.operators.sampling import sample
from newsloom.plans.article_store import ArticleStore
from newsloom.plans.feed_loading import run_feed_loading
from newsloom.plans.preparation import (
    publish_corpus,
    read_published_corpus,
    run_preparation,
    write_summary,
)
from newsloom.queries import inputs
from newsloom.session import materialize
from newsloom.sources.folder import JobFolder, read_csv
from newsloom.sources.json_files import restore_feed
from newsloom.sources.tables import ARTICLE_FIELDS, SCHEMAS, read_table

TRIAL_SAMPLE = 10_000
REPUBLISHED_CATEGORIES = 20


def load_feed_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or reject each feed file as a whole, and report where each rejected file first fails to parse."""
    return _load_feed(spark, data_dir, strict=True).files


def load_feed_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed file as JSON Lines or a JSON array, falling back to only its valid lines."""
    return _load_feed(spark, data_dir, strict=False).records


def feed_file_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load method for each feed file and the number of lines it drops."""
    return feed.load_with_fallback(
        inputs.read_repartitioned_table(spark, data_dir, "feed_lines")
    ).files


def merge_feed_into_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed records into the article store by link and return the merged store."""
    store = ArticleStore(JobFolder.fresh(spark, "article_store"))
    store.start_from(read_table(spark, data_dir, "articles"))
    store.merge(inputs.read_repartitioned_table(spark, data_dir, "feed_lines"))
    return store.read()


def articles_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive to CSV and read it back. The only change is that empty strings become null.

    The output directory is specific to this run, so any existing CSV output in it is overwritten.
    """
    folder = JobFolder.fresh(spark, "articles_csv")
    folder.write_csv(
        "articles.csv", inputs.read_repartitioned_table(spark, data_dir, "articles")
    )
    return read_csv(spark, folder.path("articles.csv"), SCHEMAS["articles"])


def align_features_with_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid vectors that match an article, and report the validation status of all other IDs."""
    folder = JobFolder.fresh(spark, "feature_table")
    vectors = read_table(spark, data_dir, "article_vectors")
    alignment = materialize(
        check_alignment(read_table(spark, data_dir, "articles"), vectors)
    )
    valid_rows = folder.write_table("features", alignment.filter("status = 'ok'"))
    folder.write_figures(
        "shape.txt", {"Rows": valid_rows.count(), "Dimensions": DIMENSIONS}
    )
    invalid_rows = alignment.filter("status != 'ok'").drop("features")
    return valid_rows.unionByName(invalid_rows, allowMissingColumns=True)


def profile_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's rows, missing values per column and duplicate rows."""
    return profiling.profile_columns(
        read_table(spark, data_dir, "articles"), ARTICLE_FIELDS
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by article count and flag those retained by the other jobs."""
    return profiling.rank_categories(read_table(spark, data_dir, "articles"))


def category_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's typical article length and distinct headline count in a single pass."""
    return profiling.sketch_categories(
        inputs.read_repartitioned_table(spark, data_dir, "articles")
    )


def clean_missing_and_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop articles without content, fill the remaining missing values and deduplicate."""
    return cleaning.deduplicate_with_counts(
        cleaning.handle_missing_values(read_table(spark, data_dir, "articles"))
    )


def sample_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of exactly 10,000 articles for trial runs."""
    return sample(read_table(spark, data_dir, "articles"), "article_id", TRIAL_SAMPLE)


def headline_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each headline a six-digit item ID and count the articles and headlines that share it."""
    return corpus.assign_item_ids(
        inputs.read_repartitioned_table(spark, data_dir, "articles")
    )


def strip_page_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plain text from raw web pages and count the HTML tags and URLs removed."""
    return corpus.strip_markup(
        inputs.read_repartitioned_table(spark, data_dir, "pages"), "page_id", "html"
    )


def suffix_rule_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the noun lemma of each non-stop word in the archive by dictionary lookup, else by plural suffix rules."""
    word_counts = lexicon.count_words(
        inputs.load_article_tokens(spark, data_dir), "words"
    )
    word_counts = word_counts.join(
        inputs.load_stop_words(spark, data_dir, "cleaning"), "word", "left_anti"
    )
    lemmas = lexicon.lemmatize_with_suffix_rules(
        word_counts, read_table(spark, data_dir, "word_forms")
    )
    return JobFolder.fresh(spark, "lemmas").write_table("lemmas", lemmas)


def prepare_news_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full preparation job on the archive and return the cleaned corpus."""
    folder = JobFolder.fresh(spark, "preparation")
    cleaning_lexicon = inputs.load_cleaning_lexicon(spark, data_dir)
    return run_preparation(
        spark, inputs.export_articles(folder, data_dir), folder.root, cleaning_lexicon
    )


def republish_news_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's corpus, then replace it with a 20-category corpus built from the merged store."""
    folder = JobFolder.fresh(spark, "republishing")
    output_path = folder.path("published")
    cleaning_lexicon = inputs.load_cleaning_lexicon(spark, data_dir)
    publish_corpus(
        spark,
        inputs.export_articles(folder, data_dir, "gzip"),
        output_path,
        cleaning_lexicon,
        compression="gzip",
    )
    folder.write_json(
        "merged.json", merge_feed_into_articles(spark, data_dir).drop("outcome"), "gzip"
    )
    publish_corpus(
        spark,
        folder.path("merged.json"),
        output_path,
        cleaning_lexicon,
        n_categories=REPUBLISHED_CATEGORIES,
        compression="gzip",
    )
    return read_published_corpus(spark, output_path).drop("article_id")


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles removed by each preparation step."""
    articles = read_table(spark, data_dir, "articles")
    return corpus.count_preparation_steps(
        articles, inputs.load_cleaning_lexicon(spark, data_dir)
    )


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven summary statistics of the prepared corpus and write the summary report."""
    summary = materialize(
        profiling.summarize_corpus(_compute_corpus_lengths(spark, data_dir))
    )
    write_summary(JobFolder.fresh(spark, "corpus_summary"), summary)
    return summary


def word_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the prepared articles' word counts with 50 equal-width bins."""
    return profiling.histogram(_compute_corpus_lengths(spark, data_dir), "word_count")


def corpus_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories of the prepared corpus by article count."""
    return profiling.rank_categories(_compute_corpus_lengths(spark, data_dir)).drop(
        "is_kept"
    )


def _load_feed(spark: SparkSession, data_dir: str, strict: bool) -> feed.LoadedFeed:
    folder = JobFolder.fresh(spark, "feed_loading")
    restore_feed(read_table(spark, data_dir, "feed_lines"), folder.path("feed"))
    return run_feed_loading(spark, folder.path("feed"), folder.root, strict)


def _compute_corpus_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = read_table(spark, data_dir, "articles")
    return materialize(
        corpus.corpus_lengths(articles, inputs.load_cleaning_lexicon(spark, data_dir))
    )

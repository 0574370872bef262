"""End-to-end tests of the CLI jobs: file input, job chaining, missing columns and output directory handling."""

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from newsloom import cli
from newsloom.queries import corpus_sql
from newsloom.sources.tables import read_table, table_path
from tests.comparing import run_sql
from tests.outputs import read_csv_report, read_metrics, read_lines


@pytest.fixture
def article_file(small_dir, tmp_path):
    """Return a function that writes the small articles table to a JSON Lines file, omitting the given columns."""

    def write_articles(*excluded_columns, last_line=""):
        rows = (
            pq.read_table(table_path(small_dir, "articles"))
            .drop_columns(list(excluded_columns))
            .to_pylist()
        )
        path = tmp_path / "articles.json"
        path.write_text(
            "".join(json.dumps(row, default=str) + "\n" for row in rows) + last_line
        )
        return str(path)

    return write_articles


def run_job(job, **options):
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    cli.main([*job.split(), *flags])


def test_chained_jobs_consume_upstream_outputs(spark, small_dir, article_file, folder):
    prepared, features, clusters = (
        folder.child(name) for name in ("prepared", "features", "clusters")
    )
    run_job(
        "prepare",
        input=article_file("article_id"),
        tables=small_dir,
        output=prepared.root,
    )
    run_job(
        "features",
        corpus=prepared.path("corpus.csv"),
        tables=small_dir,
        output=features.root,
    )
    input_paths = {
        "features": features.path("svd_features"),
        "articles": features.path("corpus.csv"),
    }
    run_job(
        "cluster",
        **input_paths,
        models=features.root,
        tables=small_dir,
        output=clusters.root,
        max_k=5,
        keywords=3,
    )
    run_job(
        "tune-density",
        **input_paths,
        models=features.root,
        output=folder.path("tuning"),
        radii=0.4,
        min_neighbours=4,
    )
    model_paths = {"models": features.root, "centres": clusters.root}
    run_job(
        "place",
        input=article_file(),
        **model_paths,
        tables=small_dir,
        output=folder.path("new"),
    )

    (summary,) = run_sql(corpus_sql.CORPUS_SUMMARY, small_dir).to_pylist()
    assert list(read_metrics(prepared, "summary.txt").values()) == list(
        map(str, summary.values())
    )
    for report in ("word_counts.csv", "categories.csv"):
        assert (
            read_csv_report(prepared, report).n_articles.sum()
            == summary["total_articles"]
        )
    assert len(read_csv_report(prepared, "input_profile.csv")) == 6
    assert (
        0
        < float(
            read_metrics(features, "explained_variance.txt")["Explained variance ratio"]
        )
        <= 1
    )
    assert (
        len(read_csv_report(clusters, "kmeans_cluster_labels.csv"))
        == summary["total_articles"]
    )
    assert [
        line.count(",") for line in read_lines(clusters, "kmeans_cluster_keywords.txt")
    ] == [2] * 5
    assert len(read_csv_report(folder, "tuning/settings.csv")) == 1
    assert folder.read_table("new/placed_articles").count() > summary["total_articles"]


@pytest.mark.parametrize(
    "job, table",
    [
        ("replay-chat", "history"),
        ("reader-interests --batch=0", "profiles/batch-0/*/rows"),
        ("stream card-counts", "card_counts/batch-0/*/rows"),
    ],
)
def test_job_writes_output_table(small_dir, folder, job, table):
    run_job(job, tables=small_dir, output=folder.root)
    assert not folder.read_table(table).isEmpty()


def test_job_rejects_non_empty_output_dir(spark, small_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(SystemExit, match="not empty"):
        run_job("replay-chat", tables=small_dir, output=tmp_path)

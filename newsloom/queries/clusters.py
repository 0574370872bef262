"""Clustering, topic modelling and nearest-neighbour queries over the article vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, get, lit

from newsloom.functions.vectors import constant_array
from newsloom.operators import density, neighbours, silhouette
from newsloom.operators.cluster_choice import summarize_density, sweep_k
from newsloom.operators.explain import collect_keywords, compute_word_cloud
from newsloom.operators.kmeans import compute_category_centroids, fit_kmeans
from newsloom.operators.reduction import map_points
from newsloom.operators.topics import fit_topics
from newsloom.operators.tsne import tsne_map
from newsloom.plans import clustering
from newsloom.plans.density_tuning import run_density_tuning
from newsloom.plans.features import SVD_FEATURES, run_features
from newsloom.plans.feed_chain import run_feed_chain
from newsloom.plans.new_articles import SavedModels, run_placement
from newsloom.plans.preparation import read_corpus
from newsloom.queries import inputs
from newsloom.queries.features import document_vectors
from newsloom.session import cached, run_concurrently, materialize
from newsloom.sources.folder import JobFolder
from newsloom.sources.tables import table_path

N_SIMILAR = 5
DEFAULT_MIN_NEIGHBOURS = 5


def analyze_news_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full clustering job on the article vectors and return each article's labels."""
    folder = JobFolder.fresh(spark, "clustering")
    _, vocabulary = inputs.load_archive_terms_and_vocabulary(spark, data_dir)
    vocabulary.save(folder)
    return clustering.run_clustering(
        spark,
        features_path=table_path(data_dir, "article_vectors"),
        articles_path=table_path(data_dir, "articles"),
        models_path=folder.root,
        output_path=folder.root,
        stop_words=inputs.load_stop_words(spark, data_dir, "cleaning"),
    )


def feed_to_clusters_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the captured feed to files and run the resumable pipeline from raw lines to clusters."""
    folder = JobFolder.fresh(spark, "feed_chain")
    feed_path, line_ids = inputs.export_feed(folder, data_dir)
    cleaning_lexicon = inputs.load_cleaning_lexicon(spark, data_dir)
    stop_words = inputs.load_stop_words(spark, data_dir)
    labelled = run_feed_chain(
        spark, feed_path, folder.root, cleaning_lexicon, stop_words
    )
    return labelled.join(line_ids, "article_id").select(
        "line_id", "category", "combined_text", "word_count", "cluster", "distance"
    )


def apply_saved_models_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all models on the archive and save them, then reload them to score the archive and the feed."""
    folder = JobFolder.fresh(spark, "saved_models")
    corpus_path = inputs.export_corpus(folder, data_dir)
    run_features(
        spark, corpus_path, folder.root, inputs.load_stop_words(spark, data_dir)
    )
    with cached(folder.read_table(SVD_FEATURES)) as points:
        fit_kmeans(points).save(folder)

    def score_feed() -> DataFrame:
        feed_path, line_ids = inputs.export_feed(folder, data_dir)
        cleaning_lexicon = inputs.load_cleaning_lexicon(spark, data_dir)
        predictions = run_placement(
            spark, feed_path, folder.root, folder.root, folder.root, cleaning_lexicon
        )
        return predictions.join(line_ids.hint("shuffle_hash"), "article_id")

    scored_feed, scored_archive = run_concurrently(
        spark,
        score_feed,
        lambda: SavedModels.load(folder, folder).apply(read_corpus(spark, corpus_path)),
    )
    output_columns = scored_archive.columns[1:]
    return scored_archive.selectExpr(
        "'archive' AS source", "article_id AS item_id", *output_columns
    ).union(scored_feed.selectExpr("'feed'", "line_id", *output_columns))


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the articles with k-means (k=15, best of ten initializations) and write quality metrics."""
    folder = JobFolder.fresh(spark, "kmeans")
    with cached(inputs.points(spark, data_dir)) as points:
        centroids = fit_kmeans(points)
        labels, (mean_silhouette,), _ = run_concurrently(
            spark,
            lambda: materialize(centroids.assign(points).drop("features")),
            lambda: silhouette.estimate_kmeans_silhouettes(points, [centroids]),
            lambda: centroids.save(folder),
        )
    clustering.write_labels(folder, labels, "cluster")
    folder.write_figures(
        "quality.txt", {"Silhouette": mean_silhouette, "Inertia": centroids.inertia}
    )
    return labels


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score and inertia for k from 5 to 20, to help choose k."""
    with cached(inputs.points(spark, data_dir)) as points:
        sweep = sweep_k(points)
    clustering.write_sweep(JobFolder.fresh(spark, "k_sweep"), sweep)
    return sweep.scores


def kmeans_on_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the articles semantically by running k-means on their mean word vectors."""
    folder = JobFolder.fresh(spark, "kmeans_on_words")
    with cached(document_vectors(spark, data_dir).drop("n_words")) as points:
        centroids = fit_kmeans(points)
        labels = materialize(centroids.assign(points).drop("features"))
    centroids.save(folder)
    clustering.write_labels(folder, labels, "cluster")
    return labels


def kmeans_cluster_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the articles and tag each with its cluster's top ten keywords."""
    with cached(inputs.points(spark, data_dir)) as points:
        labels = materialize(
            fit_kmeans(points).assign(points).select("article_id", "cluster")
        )
    return _attach_keywords(spark, data_dir, labels, "cluster")


def kmeans_cluster_word_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the articles and attach each cluster's top 100 words and weights to its lowest-ID article."""
    with cached(inputs.points(spark, data_dir)) as points:
        labels = materialize(
            fit_kmeans(points).assign(points).select("article_id", "cluster")
        )
    documents = inputs.load_article_tokens(spark, data_dir).join(labels, "article_id")
    top_words = materialize(
        compute_word_cloud(
            documents, "cluster", inputs.load_stop_words(spark, data_dir, "cleaning")
        )
    )
    clusters = labels.groupBy("cluster").agg(
        expr("count(*) AS n_articles"), expr("min(article_id) AS article_id")
    )
    report = (
        clusters.drop("article_id")
        .join(top_words, "cluster", "left")
        .orderBy("cluster", "rank")
    )
    JobFolder.fresh(spark, "word_clouds").write_csv("cluster_words.csv", report)

    cloud_expr = "sort_array(collect_list(struct(rank, struct(word, occurrences, weight) AS entry))).entry"
    clouds = clusters.join(
        top_words.groupBy("cluster").agg(expr(cloud_expr).alias("cloud")),
        "cluster",
        "left",
    )
    # Safe to broadcast: one small row for each of the 15 clusters.
    clouds_by_article = broadcast(
        clouds.selectExpr("article_id", "coalesce(cloud, array()) AS cloud")
    )
    return labels.join(clouds_by_article, "article_id", "left")


def nearest_centroid_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article to the nearest category centroid and flag whether it matches the article's category."""
    points = inputs.load_points_with_category(spark, data_dir)
    categories, centroids = compute_category_centroids(points)
    centroid_category = get(constant_array(categories, "string"), "cluster")
    assigned = centroids.assign(points).withColumn("centre_category", centroid_category)
    return assigned.selectExpr(
        "article_id",
        "cluster",
        "centre_category",
        "distance",
        "category <=> centre_category AS is_own",
    )


def cluster_category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate editorial categories against the clusters defined by the category centroids."""
    points = inputs.load_categorized_points(spark, data_dir)
    _, centroids = compute_category_centroids(points)
    folder = JobFolder.fresh(spark, "crosstab")
    return clustering.write_category_shares(folder, centroids.assign(points), "cluster")


def silhouette_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's exact silhouette score from all pairwise distances."""
    return silhouette.exact_silhouettes(
        inputs.load_categorized_points(spark, data_dir), "category"
    )


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the categories' mean silhouette score to within 0.01, in time linear in the number of points."""
    points = materialize(inputs.load_categorized_points(spark, data_dir))
    counts = materialize(
        points.selectExpr(
            "count(*) AS n_points", "count(DISTINCT category) AS n_groups"
        )
    )
    mean_silhouette = (
        silhouette.estimate_silhouette(points, "category")
        if counts.first().n_groups > 1
        else None
    )
    return counts.withColumn("silhouette", lit(mean_silhouette).cast("double"))


def radius_neighbour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each article's neighbours within the DBSCAN radius, to tune the parameters before clustering."""
    return density.neighbourhoods(inputs.points(spark, data_dir)).selectExpr(
        "article_id",
        "n_neighbours",
        f"n_neighbours >= {density.MIN_NEIGHBOURS} AS is_core",
        "nearest_id",
        "nearest_distance",
    )


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters, such as ongoing stories and boilerplate, with DBSCAN; label the rest as noise."""
    labels = density.dbscan(inputs.points(spark, data_dir))
    clustering.write_labels(JobFolder.fresh(spark, "dbscan"), labels, "cluster")
    return labels


def dbscan_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DBSCAN labels without reports. Searches the full radius, as a narrower search would split clusters."""
    return density.dbscan(inputs.points(spark, data_dir)).drop("kind")


def dbscan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the default DBSCAN parameters by cluster count, noise and silhouette score."""
    points = inputs.points(spark, data_dir)
    return summarize_density(
        points, density.dbscan(points, min_neighbours=DEFAULT_MIN_NEIGHBOURS)
    )


def tune_density_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three radii and two minimum neighbour counts by cluster count, noise and silhouette score."""
    folder = JobFolder.fresh(spark, "density_tuning")
    return run_density_tuning(
        folder,
        inputs.points(spark, data_dir),
        *inputs.load_archive_terms_and_vocabulary(spark, data_dir),
    )


def dbscan_cluster_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords of each DBSCAN cluster."""
    labels = density.dbscan(inputs.points(spark, data_dir))
    return _keywords(spark, data_dir, labels, "cluster")


def nmf_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 15 NMF topics and return each article's topic weights and dominant topic."""
    folder = JobFolder.fresh(spark, "topics")
    with cached(inputs.points(spark, data_dir)) as points:
        model = fit_topics(points)
        topic_weights = materialize(model.describe(points).drop("features"))
    model.save(folder)
    clustering.write_labels(folder, topic_weights.drop("weights"), "topic")
    return topic_weights.select(
        "article_id", lit(model.shift).alias("shift"), "weights", "topic", "residual"
    )


def nmf_topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each article with the top ten keywords of its dominant topic."""
    with cached(inputs.points(spark, data_dir)) as points:
        labels = materialize(
            fit_topics(points).describe(points).select("article_id", "topic")
        )
    return _attach_keywords(spark, data_dir, labels, "topic")


def article_map_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every article to two dimensions and select at most 5,000 for plotting."""
    coordinates = materialize(
        map_points(inputs.load_points_with_category(spark, data_dir))
    )
    clustering.write_map(
        JobFolder.fresh(spark, "map"), coordinates.filter("is_shown"), "category"
    )
    return coordinates


def tsne_article_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's t-SNE coordinates, which preserve local neighbourhoods, and its DBSCAN cluster."""
    points = inputs.points(spark, data_dir)
    coordinates, labels = run_concurrently(
        spark, lambda: tsne_map(points), lambda: density.dbscan(points).drop("kind")
    )
    labelled_coordinates = materialize(coordinates.join(labels, "article_id"))
    clustering.write_map(
        JobFolder.fresh(spark, "tsne_map"), labelled_coordinates, "cluster"
    )
    return labelled_coordinates


def similar_articles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each article, without comparing all pairs."""
    points = inputs.points(spark, data_dir).withColumnRenamed("article_id", "id")
    nearest = neighbours.nearest_others(points, N_SIMILAR)
    return nearest.selectExpr("id AS article_id", "rank", "neighbour_id", "distance")


def same_category_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each article's five exact nearest neighbours within its own category."""
    points = inputs.load_categorized_points(spark, data_dir).withColumnRenamed(
        "article_id", "id"
    )
    nearest = neighbours.nearest_in_groups(points, points, "category", N_SIMILAR)
    return nearest.selectExpr(
        "id AS article_id", "rank", "category", "neighbour_id", "distance"
    )


def _keywords(
    spark: SparkSession, data_dir: str, labels: DataFrame, group: str
) -> DataFrame:
    documents, vocabulary = inputs.load_archive_terms_and_vocabulary(spark, data_dir)
    folder = JobFolder.fresh(spark, f"{group}_keywords")
    return clustering.write_keywords(
        folder, documents.join(labels, "article_id"), group, vocabulary
    )


def _attach_keywords(
    spark: SparkSession, data_dir: str, labels: DataFrame, group: str
) -> DataFrame:
    # Safe to broadcast: one small row for each of the 15 groups.
    keywords_by_group = broadcast(
        collect_keywords(_keywords(spark, data_dir, labels, group), group)
    )
    tagged = labels.join(keywords_by_group, group, "left")
    return tagged.selectExpr(
        "article_id", group, "coalesce(keywords, array()) AS keywords"
    )

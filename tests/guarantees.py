"""Brute-force checks of invariants and error bounds for queries with no single exact result.

Each check takes the query result as a pandas DataFrame and the directory of its input tables.
"""

import math

import numpy as np
import pandas as pd
import pytest

from newsloom.queries import (
    classification_sql,
    clusters_sql,
    common_sql,
    corpus_sql,
    features_sql,
)
from tests.comparing import run_sql


def sql_to_pandas(statement, data_dir):
    return run_sql(statement, data_dir).to_pandas()


def to_matrix(column):
    return np.array(column.tolist(), dtype=float).reshape(len(column), -1)


def load_points(data_dir, condition="true"):
    statement = f"WITH {common_sql.POINTS_CTE} SELECT * FROM points WHERE {condition} ORDER BY article_id"
    points = sql_to_pandas(statement, data_dir)
    return points, to_matrix(points.v)


def align_by_key(result, expected, key="article_id"):
    assert sorted(result[key]) == sorted(expected[key])
    return result.set_index(key).loc[expected[key]].reset_index()


def pairwise_distances(left, right):
    squared = (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T
    return np.sqrt(np.maximum(squared, 0))


def iter_distance_rows(left, right):
    for start in range(0, len(left), 128):
        yield from pairwise_distances(left[start : start + 128], right)


def mean_silhouette(matrix, labels):
    labels = pd.factorize(labels)[0]
    sizes, scores = np.bincount(labels), []
    for label, row in zip(labels, iter_distance_rows(matrix, matrix)):
        sums = np.bincount(labels, row)
        a = sums[label] / max(sizes[label] - 1, 1)
        b = np.delete(sums / sizes, label).min()
        scores.append((b - a) / max(a, b) if sizes[label] > 1 and max(a, b) > 0 else 0)
    return np.mean(scores)


def compute_centroids(matrix, labels):
    return np.array([matrix[labels == label].mean(0) for label in np.unique(labels)])


def reference_kmeans_inertia(matrix, k):
    """Return the lowest inertia over ten runs of Lloyd's algorithm, initialized from random distinct points."""
    rng = np.random.default_rng(0)
    distinct_points = np.unique(matrix, axis=0)
    best_inertia = np.inf
    for _ in range(10):
        centroids = rng.permutation(distinct_points)[:k]
        labels = None
        while not np.array_equal(
            labels, labels := pairwise_distances(matrix, centroids).argmin(1)
        ):
            centroids = compute_centroids(matrix, labels)
        best_inertia = min(
            best_inertia, (pairwise_distances(matrix, centroids).min(1) ** 2).sum()
        )
    return best_inertia


def assert_cluster_quality(matrix, labels, k=15, reported_distances=None):
    labels = np.asarray(labels)
    assert sorted(set(labels)) == list(range(min(k, len(np.unique(matrix, axis=0)))))
    centroid_distances = pairwise_distances(matrix, compute_centroids(matrix, labels))
    assert np.mean(centroid_distances.argmin(1) == labels) >= 0.99
    inertia = (centroid_distances[np.arange(len(labels)), labels] ** 2).sum()
    assert inertia <= 1.1 * reference_kmeans_inertia(matrix, k) + 1e-9
    if reported_distances is not None:
        assert (reported_distances**2).sum() == pytest.approx(
            inertia, rel=0.01, abs=1e-9
        )


def assert_keywords(result, group_col, data_dir):
    weights = sql_to_pandas(features_sql.TFIDF_WEIGHTS, data_dir).merge(
        result[["article_id", group_col]]
    )
    scores = weights.groupby([group_col, "term"]).weight.sum().round(6).reset_index()
    ranked = (
        scores.sort_values(["weight", "term"], ascending=[False, True])
        .groupby(group_col)
        .term
    )
    expected = {group: list(terms[:10]) for group, terms in ranked}
    assert all(
        list(actual) == expected.get(group, [])
        for group, actual in zip(result[group_col], result.keywords)
    )


def exact_svd_spectrum(weights, n_documents):
    """Return the top 100 singular values of long-format weights and their explained variance ratios."""
    term_ids = pd.factorize(weights.term)[0]
    gram = np.zeros((term_ids.max() + 1,) * 2)
    for rows in weights.groupby("article_id").indices.values():
        values = weights.weight.to_numpy()[rows]
        gram[np.ix_(term_ids[rows], term_ids[rows])] += np.outer(values, values)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalues = np.where(eigenvalues > 1e-10, eigenvalues, 0)
    means = np.bincount(term_ids, weights.weight) / n_documents
    variances = eigenvalues / n_documents - (means @ eigenvectors) ** 2
    spectrum = np.sqrt(eigenvalues), variances / variances.sum()
    return [np.pad(values[::-1], (0, 100))[:100] for values in spectrum]


def assert_ranked(result, key, order_by, ascending=True):
    expected = (
        result.sort_values(order_by, ascending=ascending).groupby(key).cumcount() + 1
    )
    assert (result["rank"] == expected.sort_index()).all()


def assert_approx_nearest_neighbours(
    result, key, neighbour_col, queries, points, matrix, excluded_ids, k
):
    """Check neighbour ranks, counts and distances, and require a recall of at least 90%.

    ``queries`` maps each key to its vector, and ``excluded_ids`` maps it to the IDs that must not be returned.
    """
    assert_ranked(result, key, ["distance", neighbour_col])
    assert set(result[key]) <= set(queries)
    indices_by_key = result.groupby(key).indices
    hits = []
    ids = points.article_id.to_numpy()
    for query_id, row in zip(
        queries, iter_distance_rows(np.array(list(queries.values())), matrix)
    ):
        row[np.isin(ids, excluded_ids[query_id])] = np.inf
        neighbours = result.iloc[indices_by_key.get(query_id, [])]
        assert (
            neighbours[neighbour_col].nunique()
            == len(neighbours)
            == min(k, np.isfinite(row).sum())
        )
        np.testing.assert_allclose(
            neighbours.distance,
            row[np.searchsorted(ids, neighbours[neighbour_col])],
            atol=1e-6,
        )
        hits.extend(
            neighbours.distance
            <= np.partition(row, len(neighbours) - 1)[len(neighbours) - 1] + 1e-6
        )
    assert np.mean(hits) >= 0.9


def load_valid_ratings(data_dir):
    return sql_to_pandas(
        f"WITH {common_sql.VALID_RATINGS_CTE} SELECT * FROM valid", data_dir
    )


def sample_articles(result, data_dir):
    articles = sql_to_pandas("SELECT * FROM articles", data_dir)
    assert len(result) == result.article_id.nunique() == min(10_000, len(articles))
    assert len(result.merge(articles)) == len(result)
    is_sampled = articles.article_id.isin(result.article_id)
    for groups in (articles.category, pd.qcut(articles.article_id, 10)):
        share_diffs = groups[is_sampled].value_counts(
            normalize=True
        ) - groups.value_counts(normalize=True)
        assert share_diffs.abs().max() <= 0.02


def category_profile_approx(result, data_dir):
    exact = sql_to_pandas(
        f"""SELECT category, count(*) AS n, count(DISTINCT headline) AS headlines,
                   list(len({common_sql.words("short_description", 1)}))
                       FILTER (short_description IS NOT NULL) AS lengths
            FROM articles WHERE category IS NOT NULL GROUP BY category""",
        data_dir,
    )
    for actual, expected in zip(
        align_by_key(result, exact, "category").itertuples(), exact.itertuples()
    ):
        assert actual.n_articles == expected.n
        assert abs(actual.distinct_headlines - expected.headlines) <= max(
            2, 0.05 * expected.headlines
        )
        if expected.lengths is None:
            assert pd.isna(actual.median_words)
        else:
            assert actual.median_words in expected.lengths
            assert np.mean(expected.lengths < actual.median_words) <= 0.51
            assert np.mean(expected.lengths > actual.median_words) <= 0.51


def truncated_svd_features(result, data_dir):
    result = align_by_key(
        result, sql_to_pandas("SELECT article_id FROM articles", data_dir)
    )
    weights = sql_to_pandas(features_sql.TFIDF_WEIGHTS, data_dir)
    features = to_matrix(result.features)
    singular_values, _ = exact_svd_spectrum(weights, len(result))
    np.testing.assert_allclose(
        np.linalg.norm(features, axis=0), singular_values, rtol=0.05, atol=1e-9
    )
    assert (features**2).sum() >= 0.97 * (singular_values**2).sum()
    assert not features[~result.article_id.isin(weights.article_id)].any()


def svd_explained_variance(result, data_dir):
    n_articles = len(sql_to_pandas("SELECT article_id FROM articles", data_dir))
    singular_values, ratios = exact_svd_spectrum(
        sql_to_pandas(features_sql.TFIDF_WEIGHTS, data_dir), n_articles
    )
    result = result.sort_values("component")
    assert list(result.component) == list(range(1, 101))
    np.testing.assert_allclose(
        result.singular_value, singular_values, rtol=0.05, atol=1e-9
    )
    np.testing.assert_allclose(result.cumulative_ratio, ratios.cumsum(), atol=0.01)
    np.testing.assert_allclose(result.cumulative_ratio, result.variance_ratio.cumsum())


def word_embeddings(result, data_dir):
    words = sql_to_pandas(
        f"SELECT category, unnest({common_sql.tokenize_normalized()}) AS word FROM articles",
        data_dir,
    )
    counts = words.word.value_counts()
    assert dict(zip(result.word, result.occurrences)) == counts[counts >= 2].to_dict()
    matrix = to_matrix(result.embedding)
    assert (
        matrix.shape[1] == 100
        and np.isfinite(matrix).all()
        and matrix.any(axis=1).all()
    )


def category_separation(result, data_dir):
    """Return the mean intra-category minus inter-category cosine similarity of category-specific words."""
    category_words = sql_to_pandas(
        f"""SELECT word, category, count(*) AS n, sum(n) OVER (PARTITION BY word) AS total
            FROM (SELECT category, unnest({common_sql.tokenize_normalized()}) AS word FROM articles)
            GROUP BY word, category QUALIFY total >= 50 AND 2 * n > total AND category IS NOT NULL""",
        data_dir,
    ).merge(result)
    unit_vectors = to_matrix(category_words.embedding)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    labels = pd.factorize(category_words.category)[0]
    same_category = labels[:, None] == labels
    return (
        cosines[same_category & ~np.eye(len(unit_vectors), dtype=bool)].mean()
        - cosines[~same_category].mean()
    )


def engineer_news_features(result, data_dir):
    corpus = sql_to_pandas(corpus_sql.PREPARE_NEWS_CORPUS, data_dir)
    result = align_by_key(result, corpus)
    texts = [
        " ".join(w for w in text.split() if len(w) >= 3)
        for text in corpus.combined_text
    ]
    assert list(result.cleaned_text) == texts
    assert (
        to_matrix(result.category_features)
        == pd.get_dummies(corpus.category).to_numpy()
    ).all()
    assert to_matrix(result.word_features).shape == (len(corpus), 100)
    weights = sql_to_pandas(
        f"""WITH prepared AS ({corpus_sql.PREPARE_NEWS_CORPUS}),
            mentions AS (
                SELECT * FROM (SELECT article_id, unnest({common_sql.tokenize_normalized("combined_text")}) term
                               FROM prepared)
                WHERE term NOT IN {common_sql.stop_words_subquery("vectorizer")}),
            {common_sql.tfidf_weights_cte("prepared", 5000, 5, 0.85, "count(*)")}
            SELECT * FROM weights""",
        data_dir,
    )
    assert list(result.n_terms) == list(
        corpus.article_id.map(weights.article_id.value_counts()).fillna(0)
    )
    max_energy = (exact_svd_spectrum(weights, len(corpus))[0] ** 2).sum()
    assert (
        0.97 * max_energy
        <= (to_matrix(result.svd_features) ** 2).sum()
        <= max_energy * (1 + 1e-9)
    )


def kmeans_clusters(result, data_dir):
    points, matrix = load_points(data_dir)
    result = align_by_key(result, points)
    assert_cluster_quality(matrix, result.cluster, reported_distances=result.distance)


def kmeans_on_word_vectors(result, data_dir):
    documents = sql_to_pandas(features_sql.DOCUMENT_VECTORS, data_dir)
    result = align_by_key(result, documents)
    assert list(result.n_known) == list(documents.n_known)
    assert_cluster_quality(
        to_matrix(documents.features),
        result.cluster,
        reported_distances=result.distance,
    )


def kmeans_cluster_keywords(result, data_dir):
    points, matrix = load_points(data_dir)
    assert_cluster_quality(matrix, align_by_key(result, points).cluster)
    assert_keywords(result, "cluster", data_dir)


def kmeans_cluster_word_clouds(result, data_dir):
    points, matrix = load_points(data_dir)
    assert_cluster_quality(matrix, align_by_key(result, points).cluster)
    words = sql_to_pandas(
        f"""SELECT * FROM (SELECT article_id, unnest({common_sql.tokenize_normalized()}) AS word FROM articles)
            WHERE word NOT IN {common_sql.stop_words_subquery("cleaning")}""",
        data_dir,
    ).merge(result[["article_id", "cluster"]])
    cloud_rows = result[result.cloud.notna()]
    assert sorted(cloud_rows.article_id) == sorted(
        result.groupby("cluster").article_id.min()
    )
    for cluster, cloud in zip(cloud_rows.cluster, cloud_rows.cloud):
        top = sorted(
            words.word[words.cluster == cluster].value_counts().items(),
            key=lambda w: (-w[1], w[0]),
        )[:100]
        assert [tuple(entry.values()) for entry in cloud] == [
            (word, n, n / top[0][1]) for word, n in top
        ]


def kmeans_k_sweep(result, data_dir):
    _, matrix = load_points(data_dir)
    result = result.set_index("k").sort_index()
    assert list(result.index) == list(range(5, 21))
    assert list(result.index[result.is_best]) == [result.silhouette_score.idxmax()]
    for k in (5, 12, 20):
        assert result.inertia[k] <= 1.1 * reference_kmeans_inertia(matrix, k)


def analyze_news_clusters(result, data_dir):
    points, matrix = load_points(
        data_dir, "article_id IN (SELECT article_id FROM articles)"
    )
    result = align_by_key(result, points)
    (best_k,) = set(result.best_k)
    assert 5 <= best_k <= 20 and result.nmf_topic.between(0, best_k - 1).all()
    assert list(result.category) == list(points.category)
    assert list(result.dbscan_cluster) == list(reference_dbscan_labels(matrix))
    assert_cluster_quality(matrix, result.kmeans_cluster, best_k)


def reference_dbscan_labels(matrix, radius=0.5, min_neighbours=10):
    """Return labels from standard DBSCAN, expanding clusters one at a time in row order."""
    neighbourhoods = [
        np.flatnonzero(row <= radius) for row in iter_distance_rows(matrix, matrix)
    ]
    labels = np.full(len(matrix), -1)
    for seed in range(len(matrix)):
        if labels[seed] < 0 and len(neighbourhoods[seed]) >= min_neighbours:
            labels[seed], stack = labels.max() + 1, [seed]
            while stack:
                neighbours = neighbourhoods[stack.pop()]
                unassigned = (
                    neighbours[labels[neighbours] < 0]
                    if len(neighbours) >= min_neighbours
                    else []
                )
                labels[unassigned] = labels[seed]
                stack.extend(unassigned)
    return labels


def dbscan_approximate(result, data_dir):
    points, matrix = load_points(data_dir)
    labels = align_by_key(result, points).assign(exact=reference_dbscan_labels(matrix))

    def count_pairs(*columns):
        sizes = (
            labels[(labels[list(columns)] >= 0).all(axis=1)]
            .groupby(list(columns))
            .size()
        )
        return (sizes * (sizes - 1)).sum()

    assert (labels.cluster[labels.exact < 0] < 0).all()
    assert (labels.cluster[labels.exact >= 0] >= 0).mean() >= 0.95
    assert count_pairs("cluster", "exact") >= max(
        0.9 * count_pairs("exact"), 0.98 * count_pairs("cluster")
    )


def tune_density_clustering(result, data_dir):
    _, matrix = load_points(data_dir)
    param_grid = [
        (radius, min_samples) for radius in (0.3, 0.4, 0.5) for min_samples in (5, 10)
    ]
    for row, (radius, min_samples) in zip(
        result.sort_values("setting_no").itertuples(), param_grid, strict=True
    ):
        labels = reference_dbscan_labels(matrix, radius, min_samples)
        sizes = np.bincount(labels[labels >= 0])
        is_clustered = labels >= 0
        n_core = sum(
            (distances <= radius).sum() >= min_samples
            for distances in iter_distance_rows(matrix, matrix)
        )
        assert (row.eps, row.min_samples, row.n_clusters, row.n_core) == (
            radius,
            min_samples,
            len(sizes),
            n_core,
        )
        assert (row.n_noise, row.largest_cluster) == (
            (~is_clustered).sum(),
            sizes.max(initial=0),
        )
        assert row.noise_share == pytest.approx((~is_clustered).mean())
        expected = (
            mean_silhouette(matrix[is_clustered], labels[is_clustered])
            if len(sizes) > 1
            else np.nan
        )
        assert row.silhouette == pytest.approx(expected, abs=0.01, nan_ok=True)


def feed_to_clusters_resumable(result, data_dir):
    corpus = sql_to_pandas(
        f"""WITH {common_sql.FEED_RECORDS_CTE},
            articles AS (SELECT line_id AS article_id, * EXCLUDE line_id FROM deliveries)
            SELECT article_id AS line_id, * FROM ({corpus_sql.PREPARE_NEWS_CORPUS})""",
        data_dir,
    )
    result = align_by_key(result, corpus, "line_id")
    corpus_cols = ["category", "combined_text", "word_count"]
    pd.testing.assert_frame_equal(result[corpus_cols], corpus[corpus_cols])
    assert set(result.cluster) == set(range(15))
    assert (result.groupby("combined_text").cluster.nunique() == 1).all()


def silhouette_estimate(result, data_dir):
    points, matrix = load_points(data_dir, "category IS NOT NULL")
    (row,) = result.itertuples()
    assert (row.n_points, row.n_groups) == (len(points), points.category.nunique())
    assert row.silhouette == pytest.approx(
        mean_silhouette(matrix, points.category), abs=0.01
    )


def nmf_topics(result, data_dir):
    points, matrix = load_points(data_dir)
    result = align_by_key(result, points)
    weights = to_matrix(result.weights)
    shift = max(0, -matrix.min())
    assert set(result["shift"]) == {shift}
    assert (
        weights.shape[1] == 15
        and (weights >= 0).all()
        and (weights.argmax(1) == result.topic).all()
    )
    squared_singular_values = np.linalg.svd(matrix + shift, compute_uv=False) ** 2
    assert (
        squared_singular_values[15:].sum()
        <= (result.residual**2).sum()
        <= 0.75 * squared_singular_values[1:].sum()
    )


def nmf_topic_keywords(result, data_dir):
    assert align_by_key(result, load_points(data_dir)[0]).topic.between(0, 14).all()
    assert_keywords(result, "topic", data_dir)


def article_map_2d(result, data_dir):
    points, matrix = load_points(data_dir)
    result = align_by_key(result, points)
    centred = matrix - matrix.mean(0)
    for column, component in zip("xy", np.linalg.svd(centred, full_matrices=False).Vh):
        signed_component = component * np.sign(component[np.abs(component).argmax()])
        np.testing.assert_allclose(
            result[column], centred @ signed_component, atol=1e-8
        )
    assert list(result.category) == list(points.category)
    assert result.is_shown.sum() == min(5000, len(points))


def tsne_article_map(result, data_dir):
    points, matrix = load_points(data_dir)
    result, centred = align_by_key(result, points), matrix - matrix.mean(0)
    labels = result.cluster.to_numpy()
    assert list(labels) == list(reference_dbscan_labels(matrix))

    def find_nearest_neighbours(coords):
        rows = (
            row.argsort(kind="stable")[:11]
            for row in iter_distance_rows(coords, coords)
        )
        return np.array([row[row != i][:10] for i, row in enumerate(rows)])

    pca_coords = centred @ np.linalg.svd(centred, full_matrices=False).Vh[:2].T
    nearest = [
        find_nearest_neighbours(coords)
        for coords in (result[["x", "y"]].to_numpy(), matrix, pca_coords)
    ]
    tsne_dist, exact_dist, pca_dist = (
        np.linalg.norm(matrix[idx] - matrix[:, None], axis=2).mean() for idx in nearest
    )
    assert tsne_dist - exact_dist < pca_dist - tsne_dist
    is_core = np.array(
        [(row <= 0.5).sum() >= 10 for row in iter_distance_rows(matrix, matrix)]
    )
    assert (labels[nearest[0][:, 0]] == labels)[is_core].mean() >= 0.85


def similar_articles_approx(result, data_dir):
    points, matrix = load_points(data_dir)
    queries = dict(zip(points.article_id, matrix))
    excluded_ids = {article_id: [article_id] for article_id in queries}
    assert_approx_nearest_neighbours(
        result, "article_id", "neighbour_id", queries, points, matrix, excluded_ids, 5
    )


def stratified_split(result, data_dir):
    labelled = sql_to_pandas(classification_sql.CLASSIFICATION_DATASET, data_dir)
    assert list(align_by_key(result, labelled).category) == list(labelled.category)
    n_test = math.ceil(len(labelled) / 5)
    assert result.is_test.sum() == n_test
    is_test_by_class = result.groupby("category").is_test
    assert (
        (
            is_test_by_class.sum() - is_test_by_class.size() * n_test / len(labelled)
        ).abs()
        < 1
    ).all()


def predicted_categories(result, data_dir):
    stratified_split(result, data_dir)
    joined = result.merge(
        sql_to_pandas(classification_sql.CLASSIFICATION_DATASET, data_dir)
    )
    assert set(joined.predicted) <= set(joined.category)
    assert (joined.groupby("text").predicted.nunique() == 1).all()
    assert (joined.predicted == joined.category)[joined.is_test].mean() >= 0.5


def classifier_confusion_matrix(result, data_dir):
    articles = result[result.row_kind == "article"]
    cells = result[result.row_kind == "cell"].sort_values("row_id")
    predicted_categories(
        articles.rename(columns={"row_id": "article_id", "actual": "category"}),
        data_dir,
    )
    labels = sorted(set(articles.actual))
    counts = articles[articles.is_test].groupby(["actual", "predicted"]).size()
    expected = [
        (actual, predicted, counts.get((actual, predicted), 0))
        for actual in labels
        for predicted in labels
    ]
    assert list(zip(cells.actual, cells.predicted, cells.n_articles)) == expected
    assert list(cells.row_id) == list(range(len(expected))) and cells.is_test.all()


def stream_feed_categorization(result, data_dir):
    lines = sql_to_pandas(
        f"""WITH {common_sql.FEED_RECORDS_CTE}
            SELECT * FROM deliveries WHERE headline IS NOT NULL AND short_description IS NOT NULL""",
        data_dir,
    )
    training_categories = set(
        sql_to_pandas(classification_sql.CLASS_BALANCE_PLAN, data_dir).category
    )
    result = align_by_key(result, lines, "line_id")
    assert (
        list(result.category) == list(lines.category)
        and set(result.predicted) <= training_categories
    )
    assert (result.predicted == result.category)[
        result.category.isin(training_categories)
    ].mean() >= 0.5


def training_scores(result, data_dir):
    labelled = sql_to_pandas(classification_sql.CLASSIFICATION_DATASET, data_dir)
    ratings = load_valid_ratings(data_dir).merge(labelled[["article_id"]])
    accuracies, (rmse,) = (
        result[result.metric == "accuracy"],
        result[result.metric == "rmse"].itertuples(),
    )
    assert list(accuracies.model) == [
        "logistic_regression",
        "random_forest",
        "linear_svm",
    ]
    assert set(accuracies.n_scored) == {math.ceil(len(labelled) / 5)}
    assert (accuracies.value >= 0.5).all()
    assert rmse.n_scored == len(ratings) and rmse.value < ratings.rating.std()
    if "is_best" in result:
        assert list(result.index[result.is_best]) == [accuracies.value.idxmax()]


def smote_oversample(result, data_dir):
    points, matrix = load_points(
        data_dir, f"category IN {common_sql.top_categories_subquery('points')}"
    )
    originals = align_by_key(result[result.copy_no == 0], points)
    synthetic = result[result.copy_no > 0]
    assert (to_matrix(originals.features) == matrix).all()
    assert originals.neighbour_id.isna().all() and originals.gap.isna().all()
    sizes = points.category.value_counts()
    target_sizes = sizes.where(sizes < 6, sizes.clip(lower=sizes.max() // 2))
    assert result.category.value_counts().to_dict() == target_sizes.to_dict()
    assert_ranked(synthetic.assign(rank=synthetic.copy_no), "article_id", ["copy_no"])

    nearest = sql_to_pandas(clusters_sql.SAME_CATEGORY_NEIGHBOURS, data_dir)
    assert len(
        synthetic.merge(nearest, on=["article_id", "category", "neighbour_id"])
    ) == len(synthetic)
    sources = matrix[points.article_id.searchsorted(synthetic.article_id)]
    neighbours = matrix[points.article_id.searchsorted(synthetic.neighbour_id)]
    gaps = synthetic.gap.to_numpy()[:, None]
    np.testing.assert_allclose(
        to_matrix(synthetic.features),
        sources + gaps * (neighbours - sources),
        atol=1e-12,
    )
    assert (
        0 <= gaps.min()
        and gaps.max() <= 1
        and gaps.mean() == pytest.approx(0.5, abs=0.1)
    )


def baseline_cross_validation(result, data_dir):
    ratings = load_valid_ratings(data_dir)
    result = align_by_key(result, ratings, "rating_id")
    assert set(result.fold) == {1, 2, 3} and np.ptp(result.fold.value_counts()) <= 1
    users = pd.factorize(ratings.user_id)[0]
    articles = pd.factorize(ratings.article_id)[0]
    for fold in (1, 2, 3):
        is_train = (result.fold != fold).to_numpy()
        mean, user_bias = ratings.rating[is_train].mean(), 0

        def fit_bias(group_ids, other_bias, regularization):
            sums = np.bincount(
                group_ids, is_train * (ratings.rating - mean - other_bias)
            )
            return (sums / (np.bincount(group_ids, is_train) + regularization))[
                group_ids
            ]

        for _ in range(10):
            article_bias = fit_bias(articles, user_bias, 10)
            user_bias = fit_bias(users, article_bias, 15)
        expected = np.clip(mean + user_bias + article_bias, 1, 5)
        np.testing.assert_allclose(
            result.predicted[~is_train], expected[~is_train], atol=1e-9
        )


def rating_factorization(result, data_dir):
    result = align_by_key(result, load_valid_ratings(data_dir), "rating_id")
    test = result[result.is_test]
    assert len(test) == math.ceil(len(result) / 5)
    assert (
        result.predicted.between(1, 5).all()
        and (result.stars == result.predicted.round()).all()
    )
    assert (
        np.sqrt(((test.predicted - test.rating) ** 2).mean())
        <= 0.92 * test.rating.std()
    )


def factorization_cross_validation(result, data_dir):
    ratings = load_valid_ratings(data_dir)
    result = result.sort_values("fold")
    assert list(result.n_test) == [
        len(fold) for fold in np.array_split(range(len(ratings)), 3)
    ]
    assert (result.n_train + result.n_test == len(ratings)).all()
    assert (result.mae <= result.rmse).all() and (
        result.rmse <= 0.92 * ratings.rating.std()
    ).all()


def recommend_top_n(result, data_dir):
    ratings = load_valid_ratings(data_dir)
    n_unrated = (
        ratings.article_id.nunique() - ratings.groupby("user_id").article_id.nunique()
    )
    expected = n_unrated[n_unrated > 0].clip(upper=10)
    assert (
        result.groupby("user_id").article_id.nunique().to_dict() == expected.to_dict()
    )
    assert result.merge(ratings).empty and np.isfinite(result.score).all()
    assert_ranked(result, "user_id", ["score", "article_id"], [False, True])


def recommend_by_reading_history(result, data_dir):
    ratings, (points, matrix) = load_valid_ratings(data_dir), load_points(data_dir)
    liked = (
        ratings[ratings.rating >= 4]
        .drop_duplicates(["user_id", "article_id"])
        .merge(points)
    )
    user_profiles = {
        user: to_matrix(vectors).mean(0) for user, vectors in liked.groupby("user_id").v
    }
    rated_ids = dict(list(ratings.groupby("user_id").article_id))
    assert_approx_nearest_neighbours(
        result, "user_id", "article_id", user_profiles, points, matrix, rated_ids, 10
    )


def assert_top_n_recall(result, model, data_dir):
    users = model.users.toPandas().set_index("user_id")
    articles = model.articles.toPandas().set_index("article_id")
    factors = to_matrix(articles.factors)
    ratings_by_user = load_valid_ratings(data_dir).groupby("user_id")
    hits = []
    for user, recommendations in result.groupby("user_id"):
        scores = (
            model.mean
            + users.bias[user]
            + articles.bias
            + factors @ users.factors[user]
        )
        np.testing.assert_allclose(
            recommendations.score, scores[recommendations.article_id], atol=1e-9
        )
        cutoff_score = (
            scores.drop(ratings_by_user.get_group(user).article_id).nlargest(10).min()
        )
        hits.extend(recommendations.score >= cutoff_score - 1e-9)
    assert np.mean(hits) >= 0.9

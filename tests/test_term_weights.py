"""TF-IDF weighting must keep the data per task bounded as the corpus grows."""

from newsloom.operators import partitioning, tfidf


def test_partitions_are_sized_for_exploded_terms_not_stored_text(
    spark, folder, monkeypatch
):
    documents_df = folder.write_table(
        "documents",
        spark.range(500).selectExpr("id", "array('a', string(id)) AS terms"),
    )
    vocabulary = tfidf.fit_vocabulary(
        documents_df, tfidf.VocabularyLimits(1000, min_documents=1)
    )
    bytes_per_core = partitioning.stored_bytes(documents_df) // partitioning.task_count(
        spark
    )
    monkeypatch.setattr(partitioning, "TASK_BYTES", bytes_per_core)
    weights_df = tfidf.compute_tfidf_weights(documents_df, ["id"], vocabulary)
    assert weights_df.rdd.getNumPartitions() >= 8 * partitioning.task_count(spark)
    assert weights_df.count() == 1000

import pytest

from newsloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, get_tokenizer_path

# Lower the size thresholds so that a few rows exercise the code paths meant for large tables.
LOW_LIMIT_OVERRIDES = {
    "llm.batches.RUN_BYTES": 700,
    "llm.batches.CACHED_WORDS": 3,
    "llm.jaccard_join.BLOCK_SETS": 7,
    "llm.lookup.MAX_BROADCAST_BYTES": 0,
    "llm.toxicity.SHARD_EXAMPLES": 250,
    "llm.vector_search.TILE_MEMBERS": 200,
    "llm.vector_search.TILE_QUERIES": 25,
    "operators.components.EDGES_PER_TASK": 150,
    "operators.partitioning.HOT_KEY_ROWS": 10,
    "operators.partitioning.HOT_KEY_SAMPLE": 1.0,
}


@pytest.fixture(params=["usual limits", "low limits"])
def any_limits(request, monkeypatch):
    if request.param == "low limits":
        for name, value in LOW_LIMIT_OVERRIDES.items():
            monkeypatch.setattr(f"newsloom.{name}", value)


@pytest.fixture
def documents(spark):
    """Return a factory for ``(doc_id, text)`` DataFrames; rows without an ID use their zero-based index."""

    def create_documents(rows):
        rows_with_ids = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return spark.createDataFrame(rows_with_ids, "doc_id bigint, text string")

    return create_documents


@pytest.fixture(scope="session")
def byte_vocabulary():
    return get_tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary():
    return get_tokenizer_path(WORD_VOCABULARY)

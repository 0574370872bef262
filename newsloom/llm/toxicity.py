"""A toxicity classifier: FTRL-proximal logistic regression over hashed n-grams and skip-grams."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod

from newsloom.llm.batches import (
    combine_hashes,
    hash_words,
    limit_arrow_batch_size,
    map_texts,
    iter_text_slices,
)
from newsloom.llm.columns import sanitize_text
from newsloom.llm.feature_scales import Example, fit_scales
from newsloom.llm.ftrl import FtrlOptimizer, sigmoid
from newsloom.llm.lookup import LookupTable
from newsloom.operators.sampling import draw
from newsloom.session import materialize
from newsloom.sources.folder import JobFolder

HASH_BITS = 22
MAX_SKIPPED_WORDS = 2
SHARD_EXAMPLES = 5000
SHARD_BYTES = 24 << 20
# The last feature index is active for every text and serves as the intercept.
_INTERCEPT_INDEX = 1 << HASH_BITS
# Prior log-odds that a text is toxic (about 1:20).
PRIOR_MARGIN = -3.0
_WEIGHTS_SCHEMA = "feature int, weight double"
_STATE_SCHEMA = "feature int, pull float, spread float"


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of the non-zero weights by hashed feature, bounded in size by ``2 ** HASH_BITS``."""

    features: np.ndarray
    weights: np.ndarray

    def score(
        self, docs: DataFrame, text_column: str = "text", threshold: float = 0.3
    ) -> DataFrame:
        """Add ``score``, the probability that the full text is toxic, and ``predicted``, 1 if ``score >= threshold``.

        The score depends only on the text. A null or empty text is scored by the intercept alone.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.features, self.weights)
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            features, weights = broadcast_model.value
            has_weight = np.zeros(_INTERCEPT_INDEX + 1, bool)
            has_weight[features] = True
            row_indices, feature_indices = extract_hashed_features(
                texts, among=has_weight
            )
            margins = np.bincount(
                row_indices,
                weights[np.searchsorted(features, feature_indices)],
                len(texts),
            )
            return pa.array(sigmoid(PRIOR_MARGIN + margins))

        # Exploding a one-element array prevents a downstream filter from re-evaluating the UDF.
        score = explode(
            array(map_texts(docs.sparkSession, text_column, predict_proba, "double"))
        )
        scored = docs.withColumn("score", score)
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def save(self, folder: JobFolder, name: str = "toxicity_weights") -> None:
        table = pa.table({"feature": self.features, "weight": self.weights})
        folder.write_table(name, folder.spark.createDataFrame(table, _WEIGHTS_SCHEMA))

    @classmethod
    def load(cls, folder: JobFolder, name: str = "toxicity_weights") -> ToxicityModel:
        table = folder.read_table(name, _WEIGHTS_SCHEMA).toArrow().sort_by("feature")
        return cls(*(column.to_numpy() for column in table.columns))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int | None = 40_000,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    n_rounds: int = 3,
    n_epochs: int = 3,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels``; other labels and null ids are ignored.

    At most ``max_examples`` labelled ids are sampled uniformly; None uses all of them. Identical texts
    are deduplicated and count as toxic if any of their labels is 1. An active feature takes its scale
    as its value (see ``feature_scales``), and the scales are folded into the returned weights.

    Training uses iterative parameter mixing over shards of bounded size. In each of ``n_rounds``
    rounds, every shard runs ``n_epochs`` online epochs from the shared state, and the resulting states
    are averaged. Sharding depends only on the data, so the model is the same on any number of cores.
    With no examples every text gets the prior score, 0.05; with examples of only one class, every
    score is biased toward that class.
    """
    limit_arrow_batch_size(docs.sparkSession)
    label = col(label_column).cast("int")
    valid_labels = (
        labels.select(col(id_column).alias("id"), label.alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    if max_examples is not None:
        valid_labels = (
            valid_labels.groupBy("id")
            .agg(F.max("label").alias("label"))
            .orderBy(draw("id"))
            .limit(max_examples)
        )
    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    examples = (
        LookupTable.of(valid_labels)
        .join(texts, "id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    examples = materialize(examples.withColumn("draw", draw("text")))

    stats = examples.selectExpr(
        "count(*)", "count_if(label = 1)", "sum(octet_length(text))"
    )
    n_examples, n_toxic, n_bytes = stats.first()
    n_shards = math.ceil(
        max(1, n_examples / SHARD_EXAMPLES, (n_bytes or 0) / SHARD_BYTES)
    )
    shards = examples.repartitionById(n_shards, pmod("draw", lit(n_shards)).cast("int"))
    scales = fit_scales(
        shards, _build_examples, _INTERCEPT_INDEX + 1, (n_examples - n_toxic, n_toxic)
    )
    state = np.zeros(0, np.int32), np.zeros(0), np.zeros(0)
    for round_index in range(n_rounds):
        state = _train_and_average_shards(
            shards, n_shards, scales, state, optimizer, n_epochs, seed=round_index
        )
    features, linear, accumulator = state
    weights = (
        optimizer.weights(linear, accumulator) * _feature_values(*scales)[features]
    )
    return ToxicityModel(features[weights != 0], weights[weights != 0])


def extract_hashed_features(
    texts: pa.Array, among: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct ``(row, feature)`` pairs, optionally filtered by the feature mask ``among``.

    Features are the intercept, lowercased unigrams, bigrams, and skip-grams that skip up to
    ``MAX_SKIPPED_WORDS`` words.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N} ]+", " "
    )
    word_hashes, word_rows = hash_words(pc.ascii_split_whitespace(normalized))

    def pack_keys(row_indices: np.ndarray, features: np.ndarray) -> np.ndarray:
        selected = slice(None) if among is None else among[features]
        return row_indices[selected] * (_INTERCEPT_INDEX + 1) + features[selected]

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)

    keys = [
        pack_keys(np.arange(len(texts)), np.full(len(texts), _INTERCEPT_INDEX)),
        pack_keys(word_rows, to_buckets(word_hashes)),
    ]
    for gap in range(1, MAX_SKIPPED_WORDS + 2):
        same_text = word_rows[gap:] == word_rows[:-gap]
        pair_hashes = combine_hashes(
            word_hashes[:-gap] + np.uint64(gap > 1), word_hashes[gap:]
        )
        keys.append(
            pack_keys(word_rows[gap:][same_text], to_buckets(pair_hashes[same_text]))
        )
    sorted_keys = np.sort(np.concatenate(keys))
    return np.divmod(
        sorted_keys[np.diff(sorted_keys, prepend=-1) > 0], _INTERCEPT_INDEX + 1
    )


def _feature_values(features: np.ndarray, scales: np.ndarray) -> np.ndarray:
    values = np.zeros(_INTERCEPT_INDEX + 1, np.float32)
    values[features], values[_INTERCEPT_INDEX] = scales, 1
    return values


def _train_and_average_shards(
    shards: DataFrame,
    n_shards: int,
    scales: tuple,
    state: tuple,
    optimizer: FtrlOptimizer,
    n_epochs: int,
    seed: int,
) -> tuple[np.ndarray, ...]:
    """Train each shard from ``state`` and return the averaged FTRL state ``(features, linear, accumulator)``.

    The linear term and the gradient accumulator are stored in the ``pull`` and ``spread`` columns.
    """
    broadcast_params = shards.sparkSession.sparkContext.broadcast(
        {"scales": scales, "state": state}
    )

    def train_shard(batches):
        values = _feature_values(*broadcast_params.value["scales"])
        has_scale = values > 0
        examples = sorted(
            (
                example
                for batch in batches
                for example in _build_examples(batch, has_scale)
            ),
            key=lambda e: e.draw,
        )
        linear, accumulator = np.zeros((2, _INTERCEPT_INDEX + 1), np.float32)
        state_features, linear[state_features], accumulator[state_features] = (
            broadcast_params.value["state"]
        )
        rng = np.random.default_rng(seed)
        for _ in range(n_epochs):
            for index in rng.permutation(len(examples)):
                _, features, label = examples[index]
                optimizer.learn(
                    linear,
                    accumulator,
                    features,
                    label,
                    values[features],
                    offset=PRIOR_MARGIN,
                )
        # Prune features far below the L1 threshold to keep the broadcast state small.
        retained = np.flatnonzero(np.abs(linear) > optimizer.l1 / 4).astype(np.int32)
        yield pa.record_batch(
            {
                "feature": retained,
                "pull": linear[retained],
                "spread": accumulator[retained],
            }
        )

    state_sums = (
        shards.mapInArrow(train_shard, _STATE_SCHEMA)
        .groupBy("feature")
        .sum("pull", "spread")
        .toArrow()
    )
    features, linear, accumulator = (
        column.to_numpy() for column in state_sums.sort_by("feature").columns
    )
    return features, linear / n_shards, accumulator / n_shards


def _build_examples(
    batch: pa.RecordBatch, among: np.ndarray | None = None
) -> list[Example]:
    features = []
    for row_slice in iter_text_slices(batch["text"]):
        row_indices, feature_indices = extract_hashed_features(
            batch["text"][row_slice], among
        )
        features += np.split(
            feature_indices.astype(np.int32), np.flatnonzero(np.diff(row_indices)) + 1
        )
    return list(
        map(Example, batch["draw"].to_pylist(), features, batch["label"].to_pylist())
    )

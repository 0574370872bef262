import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import jaccard_join
from newsloom.llm.families import compute_blocking_keys
from newsloom.llm.jaccard_join import drop_near_duplicates, jaccard_components
from newsloom.llm.shingle_sets import ShingleSets, find_similar_pairs
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    apply_random_edits,
    random_text,
    with_clashing_columns,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def links_of(shingle_sets, threshold):
    min_similarity = Fraction(str(threshold))
    return {
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and overlap >= min_similarity * (len(left) + len(right) - overlap)
    }


def brute_force_components(texts, threshold, width):
    shingle_sets = [shingles(text, width) for text in texts]
    components, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in links_of(shingle_sets, threshold):
        low, high = sorted((components[a], components[b]))
        components = [
            low if component == high else component for component in components
        ]
        n_links[a] += 1
        n_links[b] += 1
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, n_links)
    )


def generate_near_duplicates(seed):
    """Generate chain- and star-shaped near-duplicate groups of varying text length.

    Also includes exact duplicates and texts that only share a passage.
    """
    rng, texts = random.Random(seed), []
    for n_words in (3, 7, 12, 18, 33, 35, 66, 70, 130, 260, 520):
        variants = [words(rng, n_words)]
        for _ in range(40 if n_words == 130 else 9):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice(variants),
                    rng.randint(0, 1 + n_words // 60),
                    lambda: random_text(rng, 1),
                )
            )
            variants.append(
                variants[-1][
                    : max(1, len(variants[-1]) - rng.randint(1, 1 + n_words // 8))
                ]
            )
        texts += map(" ".join, variants)
    passage = random_text(rng, 60)
    texts += [f"{passage} {random_text(rng, n)}" for n in range(1, 40)] + [
        texts[-1].upper(),
        *EDGE_CASE_TEXTS,
        "ONE",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9, 1.0])
def test_bitmap_filter_and_blocking_keys_have_no_false_negatives(threshold):
    texts = generate_near_duplicates(seed=1)
    min_similarity = Fraction(str(threshold))
    shingle_sets = ShingleSets.of_texts(pa.array(texts), 3)
    expected = links_of([shingles(t, 3) for t in texts], threshold)
    assert (
        set(
            zip(
                *find_similar_pairs(
                    shingle_sets, np.arange(len(texts)), None, min_similarity
                )
            )
        )
        == expected
    )
    blocking_keys = [
        set(keys)
        for keys in compute_blocking_keys(shingle_sets, min_similarity).to_pylist()
    ]
    assert all(blocking_keys[a] & blocking_keys[b] for a, b in expected)


@pytest.mark.parametrize("threshold, width", [(0.9, 3), (0.8, 5)])
def test_components_and_link_counts_match_brute_force(
    documents, any_limits, threshold, width
):
    texts = generate_near_duplicates(seed=0)
    actual = jaccard_components(documents(texts), threshold, width).collect()
    assert sorted(map(tuple, actual)) == brute_force_components(texts, threshold, width)


def test_skewed_near_duplicate_group_has_linear_cost(documents, monkeypatch):
    rng = random.Random(3)
    tile_row_counts = []
    original_compare = jaccard_join._compare
    base_words = words(rng, 200)
    texts = [
        " ".join(apply_random_edits(rng, base_words, 1, lambda: f"new{i}"))
        for i in range(6000)
    ]
    texts += [" ".join(base_words[:185]), " ".join(base_words[:140])]

    def compare_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    actual = (
        jaccard_components(documents(texts))
        .groupBy("component_id", "n_links")
        .count()
        .collect()
    )
    assert sorted(map(tuple, actual)) == [(0, 6000, 6001), (6001, 0, 1)]
    assert tile_row_counts[0] < len(texts)


def test_threshold_is_inclusive(documents):
    tokens = [f"w{i}" for i in range(10)]
    texts = [" ".join(tokens), " ".join(tokens[:9]), " ".join([*tokens[1:], "other"])]
    components_df = jaccard_components(documents(texts), 0.9, shingle_words=1).orderBy(
        "doc_id"
    )
    assert [row.component_id for row in components_df.collect()] == [0, 0, 2]


def test_handles_edge_case_rows(documents):
    long_text = random_text(random.Random(2), 200_000)
    rows = [
        (None, "a b"),
        (3, "a b"),
        (3, "a b"),
        (3, "c"),
        (4, "A B"),
        (5, None),
        (6, None),
    ]
    rows += [(8, long_text), (7, f"{long_text} more")]
    actual = (
        jaccard_components(documents(rows))
        .select("doc_id", "component_id", "n_links")
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == sorted(
        [
            (None, None, 0),
            (3, 3, 2),
            (3, 3, 2),
            (3, 3, 0),
            (4, 3, 2),
            (5, 5, 0),
            (6, 6, 0),
            (7, 7, 1),
            (8, 7, 1),
        ],
        key=str,
    )
    deduplicated = (
        drop_near_duplicates(with_clashing_columns(documents(rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in deduplicated] == [None, 3, 3, 3, 5, 6, 7]
    assert_clashing_columns_preserved(deduplicated)


def test_handles_empty_input(documents):
    assert jaccard_components(documents([])).collect() == []

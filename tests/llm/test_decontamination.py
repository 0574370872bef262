import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, inline

from newsloom.llm.decontamination import (
    WEIGHT_SCALE,
    index_benchmark,
    add_item_fragments,
)
from newsloom.llm.simhash import HammingIndex, simhash
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    apply_random_edits,
    random_text,
    with_clashing_columns,
    words,
)


def benchmark(spark, texts):
    rows = [
        text if isinstance(text, tuple) else (item_id, text)
        for item_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "item_id bigint, text string")


def brute_force_matches(texts, items, threshold):
    """Return the best sliding-window weighted Jaccard similarity per (doc_id, item_id), if at least ``threshold``."""

    def extract_shingles(text):
        tokens = re.findall(r"\w+", text.lower())
        return [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]

    bags = [Counter(extract_shingles(item)) for item in items]
    doc_freq = Counter(shingle for bag in bags for shingle in bag)

    def sum_idf_weights(bag):
        return sum(
            n * math.floor(math.log1p(len(bags) / doc_freq.get(s, 1)) * WEIGHT_SCALE)
            for s, n in bag.items()
        )

    best_similarity = {}
    for doc_id, doc_shingles in enumerate(map(extract_shingles, texts)):
        for item_id, bag in enumerate(bags):
            for start in range(len(doc_shingles) if bag.keys() & doc_shingles else 0):
                window = Counter(doc_shingles[start : start + bag.total()])
                similarity = sum_idf_weights(window & bag) / sum_idf_weights(
                    window | bag
                )
                if similarity >= best_similarity.get((doc_id, item_id), threshold):
                    best_similarity[doc_id, item_id] = similarity
    return best_similarity


def test_simhash_bits_follow_weighted_majority(spark):
    rng = random.Random(0)
    features = [(rng.getrandbits(64) - 2**63, rng.randint(1, 9)) for _ in range(21)]
    df = spark.createDataFrame(features, "key bigint, weight bigint")
    expected_bits = [
        sum(weight if key >> bit & 1 else -weight for key, weight in features) > 0
        for bit in range(64)
    ]
    fingerprint = df.agg(simhash("key", col("weight"))).first()[0]
    assert fingerprint % 2**64 == sum(
        is_set << bit for bit, is_set in enumerate(expected_bits)
    )


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(3, 4), HammingIndex(12, 5)]
)
def test_hamming_index_finds_each_pair_within_radius_exactly_once(spark, index):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    fingerprints = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(12)))
        for _ in range(90)
    ]
    df = spark.createDataFrame(
        [(n, bits - 2**63) for n, bits in enumerate(fingerprints)], "n int, bits bigint"
    )
    index_df = df.select(
        col("n").alias("m"),
        col("bits").alias("theirs"),
        inline(index.entries(col("bits"))),
    )
    candidates_df = df.select("*", inline(index.probes(col("bits")))).join(
        index_df, ["block", "value"]
    )
    actual = (
        candidates_df.filter(index.accepts(col("bits"), col("theirs"), col("block")))
        .select("n", "m")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (n, m)
        for n, a in enumerate(fingerprints)
        for m, b in enumerate(fingerprints)
        if (a ^ b).bit_count() <= index.radius
    ]


def test_matches_agree_with_brute_force(spark, documents, any_limits):
    rng = random.Random(2)
    template = "which of the following is true of"
    items = [f"{template} {random_text(rng, n)}" for n in (8, 8, 30)] + [
        random_text(rng, n) for n in (6, 14, 59, 90)
    ]
    items.append(f"{random_text(rng, 6)} " * 4)
    texts = [f"{template} {random_text(rng, 20)}", random_text(rng, 50)]
    for item in items:
        variants = [
            " ".join(apply_random_edits(rng, item.split(), n, lambda: words(rng, 1)[0]))
            for n in (1, 1, 1, 2, 5)
        ]
        for leak in (
            item.upper().replace(" ", ",\n"),
            item[: len(item) * 9 // 10],
            item[len(item) // 2 :],
            *variants,
        ):
            texts.append(
                f"{random_text(rng, rng.randrange(20))} {leak} {random_text(rng, rng.choice([0, 15]))}"
            )
    actual = (
        index_benchmark(benchmark(spark, items)).matches(documents(texts)).collect()
    )
    expected = brute_force_matches(texts, items, 0.8)
    assert 20 < len(expected) == len(actual) < len(texts) - 20
    assert {
        (row.doc.id, row.item_id): row.similarity for row in actual
    } == pytest.approx(expected)


def test_repeated_shingles_use_multiset_intersection(spark, documents):
    rng = random.Random(5)
    repeated_phrase = random_text(rng, 7)
    body = random_text(rng, 150)
    items = [
        " ".join([repeated_phrase] * 3 + [body] + [repeated_phrase] * 2),
        " ".join([repeated_phrase] * 6),
    ]
    texts = [
        " ".join(
            [random_text(rng, rng.randrange(200))]
            + [repeated_phrase] * n_before
            + [body]
            + [repeated_phrase] * n_after
        )
        for n_before in (0, 2, 3, 9)
        for n_after in (0, 2, 6)
    ]
    actual = (
        index_benchmark(benchmark(spark, items)).matches(documents(texts)).collect()
    )
    expected = brute_force_matches(texts, items, 0.8)
    assert len(set(expected.values())) > 2
    assert {
        (row.doc.id, row.item_id): row.similarity for row in actual
    } == pytest.approx(expected)


def test_repeated_shingle_does_not_dominate_fingerprint(spark, documents):
    rng = random.Random(7)
    items, texts = [], []
    for digit, (item_repeats, text_repeats) in enumerate([(45, 5), (5, 45)] * 3):
        question = random_text(rng, 400)
        answer = random_text(rng, 50)
        items.append(" ".join([question, *[str(digit)] * item_repeats, answer]))
        texts.append(" ".join([question, *[str(digit)] * text_repeats, answer]))
    actual = (
        index_benchmark(benchmark(spark, items)).matches(documents(texts)).collect()
    )
    expected = brute_force_matches(texts, items, 0.8)
    assert len(expected) == len(items)
    assert {
        (row.doc.id, row.item_id): row.similarity for row in actual
    } == pytest.approx(expected)


def test_matches_very_long_item_and_full_benchmark_dump(spark, documents):
    rng = random.Random(6)
    long_item = words(rng, 30_000)
    questions = [
        f"which of the following is true of {random_text(rng, rng.randint(8, 30))}"
        for _ in range(400)
    ]
    texts = [
        " ".join(["once", "more", *long_item]),
        " ".join(long_item[:27_000]),
        " ".join(long_item[:15_000]),
    ]
    index = index_benchmark(benchmark(spark, [" ".join(long_item), *questions]))
    matches = index.matches(documents([*texts, "\n".join(questions)])).collect()
    actual = {(row.doc.id, row.item_id): row for row in matches}
    assert actual.keys() == {
        (0, 0),
        (1, 0),
        *((3, item_id) for item_id in range(1, 401)),
    }
    assert (
        actual[0, 0].similarity,
        actual[0, 0].distance,
        actual[0, 0].first_word,
    ) == (1, 0, 2)
    assert actual[1, 0].similarity == pytest.approx(26_996 / 29_996)


def test_handles_edge_case_rows(spark, documents):
    rng = random.Random(3)
    item = random_text(rng, 20)
    null_id_item = random_text(rng, 20)
    items = [
        (1, item),
        (1, item),
        (2, item.title()),
        (3, None),
        (4, "?!"),
        (5, "red herring"),
        (None, null_id_item),
    ]
    index = index_benchmark(with_clashing_columns(benchmark(spark, items)))
    leaks = [
        (None, item),
        (20, item),
        (20, item),
        (21, "A red, herring."),
        (22, null_id_item),
    ]
    leaks.append((23, f"{random_text(rng, 200_000)} {item}"))
    flagged = index.flag(
        with_clashing_columns(
            documents([*EDGE_CASE_TEXTS, (20, "red or herring"), *leaks])
        )
    ).collect()
    assert len(flagged) == len(EDGE_CASE_TEXTS) + 1 + len(leaks)
    assert sorted(
        ((row.doc_id, row.item_ids) for row in flagged if row.contaminated), key=str
    ) == sorted(
        [(None, [1, 2]), (20, [1, 2]), (20, [1, 2]), (21, [5]), (22, []), (23, [1, 2])],
        key=str,
    )
    assert all(row.similarity == row.contaminated for row in flagged)
    assert_clashing_columns_preserved(flagged)
    assert index.flag(documents([])).collect() == []


def test_fragments_match_item_with_inner_lines_removed(spark, documents):
    rng = random.Random(4)
    first, inner, last = (random_text(rng, n) for n in (5, 20, 4))
    items_df = benchmark(spark, [f"{first}\n{inner}\n{last}", None])
    docs_df = documents(
        [
            f"{random_text(rng, 9)} {fragment} {random_text(rng, 9)}"
            for fragment in (f"{first}\n{last}", inner, first)
        ]
    )
    flagged_df = (
        index_benchmark(add_item_fragments(items_df)).flag(docs_df).orderBy("doc_id")
    )
    assert [row.item_ids for row in flagged_df.collect()] == [[0], [0], []]


def test_empty_benchmark_flags_no_documents(spark, documents):
    flagged_df = index_benchmark(benchmark(spark, [])).flag(documents(["a b c d e f"]))
    assert [row.contaminated for row in flagged_df.collect()] == [False]

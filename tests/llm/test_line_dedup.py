import random

import pytest

from newsloom.llm.line_dedup import dedup_lines
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)


def is_within_edit_distance(left, right, max_edits):
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_len:], right[prefix_len:]
    if not (left and right and max_edits):
        return len(left) + len(right) <= max_edits
    return any(
        is_within_edit_distance(left[a:], right[b:], max_edits - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_line_dedup(texts, max_edits, min_fuzzy_chars):
    def is_duplicate(line, other):
        return (
            line == other
            or min(len(line), len(other)) >= min_fuzzy_chars
            and is_within_edit_distance(line, other, max_edits)
        )

    seen_lines, results = set(), []
    for text in texts:
        retained_lines, n_near_duplicates = [], 0
        for raw_line in text.split("\n"):
            line = raw_line.strip(" \t\r")
            if line and any(is_duplicate(line, other) for other in seen_lines):
                n_near_duplicates += line not in seen_lines
            else:
                retained_lines.append(raw_line)
            seen_lines.add(line)
        results.append(
            (
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
                n_near_duplicates,
            )
        )
    return results


def corpus(seed, longest):
    """Generate documents of randomly edited lines.

    Some lines use a two-letter alphabet so that they resemble shifted copies of themselves.
    """
    rng, lines = random.Random(seed), ["", " ", "\t"] * 3
    for length in (4, 7, 9, 23, 24, 25, 26, 49, 50, longest):
        for alphabet in ("ab", "abcdefghé👩 "):
            variants = [rng.choices(alphabet, k=length)]
            for _ in range(14):
                variants.append(
                    apply_random_edits(
                        rng,
                        rng.choice(variants),
                        rng.randint(0, 3),
                        lambda: rng.choice(alphabet),
                    )
                )
            lines += [
                "".join(variant) + rng.choice(["", "", "\r"]) for variant in variants
            ]
    lines += [f"the hot line number {chr(0x4E00 + i)} of many" for i in range(60)]
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]


def collect_results(deduplicated_df):
    return [
        (row.text, row.n_removed_lines, row.n_near_lines)
        for row in deduplicated_df.orderBy("doc_id").collect()
    ]


def test_edit_distance_one_matches_brute_force(documents, any_limits):
    texts = corpus(seed=0, longest=700)
    assert collect_results(
        dedup_lines(documents(texts), 1, min_fuzzy_chars=8)
    ) == brute_force_line_dedup(texts, 1, 8)


@pytest.mark.parametrize("max_edits", [0, 2])
def test_other_edit_distances_match_brute_force(documents, max_edits):
    texts = corpus(seed=1, longest=75)
    assert collect_results(
        dedup_lines(documents(texts), max_edits, min_fuzzy_chars=8)
    ) == brute_force_line_dedup(texts, max_edits, 8)


def test_handles_edge_case_rows(documents):
    long_line = random_text(random.Random(2), 60_000)
    near_duplicate, distinct_line = (
        f"{long_line[:77_777]}{insertion}{long_line[77_777:]}"
        for insertion in ("#", "%%%")
    )
    rows = [
        (None, "first\nunnamed"),
        (1, "first\n\nfirst"),
        (1, "first\n\nfirst"),
        (2, None),
        (3, ""),
        (4, "first"),
    ]
    rows += [(5, long_line), (6, near_duplicate), (7, distinct_line)]
    deduplicated_df = dedup_lines(with_clashing_columns(documents(rows)))
    assert collect_results(deduplicated_df) == [
        ("unnamed", 1, 0),
        ("first\n", 1, 0),
        ("first\n", 1, 0),
        (None, 0, 0),
        ("", 0, 0),
        ("", 1, 0),
        (long_line, 0, 0),
        ("", 1, 1),
        (distinct_line, 0, 0),
    ]
    assert_clashing_columns_preserved(deduplicated_df.collect())


def test_deduplicates_lines_across_texts_with_same_doc_id(documents):
    rows = dedup_lines(documents([(1, "shared\na"), (1, "shared\nb")])).collect()
    assert sorted(line for row in rows for line in row.text.split("\n")) == [
        "a",
        "b",
        "shared",
    ]


def test_handles_empty_input(documents):
    assert dedup_lines(documents([])).collect() == []

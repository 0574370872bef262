"""Stop word removal and lemmatization, implemented with joins to support dictionaries of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, first

from newsloom.operators.partitioning import join_lookup
from newsloom.session import materialize

MAX_INLINE_WORDS = 2000

# English plural suffixes and their singular replacements.
PLURAL_SUFFIXES = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}
_SINGULAR_SUFFIX_PATTERN = "(ss|us)$"
_SHORTEST_LEMMA = "min(struct(length(lemma), lemma)).lemma"


def get_stop_list(stop_words: DataFrame, list_name: str) -> DataFrame:
    """Return the ``word`` column of the named stop list."""
    return stop_words.filter(col("list_name") == list_name).select("word")


def get_noun_lemmas(word_forms: DataFrame) -> DataFrame:
    """Return ``(word, lemma)`` with each form's shortest noun lemma, breaking ties lexicographically."""
    nouns = word_forms.filter("word_class = 'noun'").withColumnRenamed("form", "word")
    return nouns.groupBy("word").agg(expr(_SHORTEST_LEMMA).alias("lemma"))


def build_cleaning_lexicon(stop_words: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Build the ``(word, replacement)`` rules for corpus cleaning: drop stop words and lemmatize nouns."""
    stop_list = get_stop_list(stop_words, "cleaning").distinct()
    lemma_rules = (
        get_noun_lemmas(word_forms)
        .filter("word != lemma")
        .join(stop_list, "word", "left_anti")
    )
    return lemma_rules.toDF("word", "replacement").unionByName(
        stop_list, allowMissingColumns=True
    )


def rewrite_words(
    df: DataFrame, key: str, columns: Sequence[str], rules: DataFrame
) -> DataFrame:
    """Apply ``(word, replacement)`` rules to word arrays, preserving word order.

    A null replacement drops the word, and words without a rule are unchanged. All ``columns`` share
    one shuffle on the unique ``key``; the other columns are carried only on the first exploded row.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    end_offsets = [
        " + ".join(f"size({name})" for name in columns[: i + 1])
        for i in range(len(columns))
    ]
    words = df.selectExpr(
        key,
        f"struct({', '.join(passthrough_cols)}) AS rest",
        f"array(0, {', '.join(end_offsets)}) AS ends",
        f"concat({', '.join(columns)}) AS words",
    ).selectExpr(key, "rest", "ends", "posexplode_outer(words) AS (at, word)")
    when_clauses = " ".join(
        f"WHEN at < ends[{i + 1}] THEN {i}" for i in range(len(columns))
    )
    words = words.selectExpr(
        key,
        "if(at > 0, NULL, rest) AS rest",
        f"CASE {when_clauses} END AS part",
        "at",
        "word",
    )
    rewritten = join_lookup(
        words, rules.selectExpr("*", "true AS listed"), "word", key, "left"
    ).withColumn("word", expr("if(listed, replacement, word)"))

    def collect_ordered_words(col_idx: int) -> Column:
        entry_expr = (
            f"if(part = {col_idx} AND word IS NOT NULL, struct(at, word), NULL)"
        )
        return expr(f"sort_array(collect_list({entry_expr})).word").alias(
            columns[col_idx]
        )

    regrouped = rewritten.groupBy(key).agg(
        first("rest", ignorenulls=True).alias("rest"),
        *map(collect_ordered_words, range(len(columns))),
    )
    return regrouped.select("rest.*", *columns).select(df.columns)


def drop_words(
    df: DataFrame, key: str, column: str, stop_words: DataFrame
) -> DataFrame:
    """Remove ``stop_words`` from a word array, using an inline filter for short lists and a join otherwise."""
    inline_words = [
        row.word for row in stop_words.limit(MAX_INLINE_WORDS + 1).collect()
    ]
    if len(inline_words) <= MAX_INLINE_WORDS:
        return df.withColumn(
            column, F.filter(column, lambda word: ~word.isin(inline_words))
        )
    rules = stop_words.distinct().selectExpr("word", "string(NULL) AS replacement")
    return rewrite_words(df, key, [column], rules)


def count_words(df: DataFrame, words_col: Column | str, *group_cols: str) -> DataFrame:
    """Count the ``occurrences`` of each ``word``, overall or per group."""
    exploded = df.select(*group_cols, explode(words_col).alias("word"))
    return exploded.groupBy(*group_cols, "word").agg(count("*").alias("occurrences"))


def lemmatize_with_suffix_rules(
    word_counts: DataFrame, word_forms: DataFrame
) -> DataFrame:
    """Assign a noun lemma to each word in ``word_counts`` and record its source in ``origin``.

    Dictionary lemmas take precedence. Otherwise, a plural suffix rule is applied if the resulting
    singular form also appears in ``word_counts``.
    """
    words = materialize(word_counts)
    candidate_exprs = ", ".join(
        f"if(endswith(word, '{plural}'), left(word, length(word) - {len(plural)}) || '{singular}', NULL)"
        for plural, singular in PLURAL_SUFFIXES.items()
    )
    rule_lemmas = (
        words.filter(~col("word").rlike(_SINGULAR_SUFFIX_PATTERN))
        .selectExpr("word", f"explode(array({candidate_exprs})) AS lemma")
        .join(words.selectExpr("word AS lemma"), "lemma", "left_semi")
        .groupBy("word")
        .agg(expr(_SHORTEST_LEMMA).alias("by_rule"))
    )
    joined = words.join(get_noun_lemmas(word_forms), "word", "left").join(
        rule_lemmas, "word", "left"
    )
    return joined.selectExpr(
        "word",
        "coalesce(lemma, by_rule, word) AS lemma",
        """CASE WHEN lemma IS NOT NULL THEN 'dictionary'
                WHEN by_rule IS NOT NULL THEN 'rule'
                ELSE 'unchanged' END AS origin""",
        "occurrences",
    )

"""Group spelling variants by transitively mapping each word to a much more frequent word at edit distance one.

Word counts are aggregated before the shuffle, so even a word that makes up a third of the corpus causes no skew.
All later steps run on the vocabulary and use built-in Spark functions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from gatetally.llm.partenum import find_one_edit_pairs
from gatetally.scratch import (
    materialize,
    materialize_large,
    release,
    replace_materialized,
)


def extract_letter_runs(text: Column) -> Column:
    """Extract maximal runs of A-Z, a-z and U+00C0 to U+00FF, lowercasing A to Z. Return null for null input."""
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(r"[a-zÀ-ÿ]+"), 0
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: int = 10,
    word_col: str = "word",
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word, given one input row per occurrence.

    Words are included if they have at least ``min_length`` code points and occur ``n >= min_count`` times. ``n_near``
    counts the neighbours that differ by one inserted, deleted or substituted code point. The most frequent neighbour is
    the word's canonical ``form`` if its count, ``form_n``, is at least ``dominance * n``; otherwise both are null. Ties
    go to the first word in code point order. ``root`` is the end of the chain of forms, and may be the word itself.

    Null and empty words are dropped, and long words are not truncated. Duplicate rows count as separate occurrences.
    Other columns are ignored, and empty input returns an empty result.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could lead in a circle")
    words = occurrences.select(col(word_col).alias("word")).where(
        length("word") >= max(min_length, 1)
    )
    counts = materialize_large(
        words.groupBy("word").agg(count("*").alias("n")).where(col("n") >= min_count)
    )
    pairs = find_one_edit_pairs(counts)
    word_forms = materialize_large(_with_canonical_forms(counts, pairs, dominance))
    release(counts, pairs)
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _with_canonical_forms(
    counts: DataFrame, pairs: DataFrame, dominance: int
) -> DataFrame:
    edges = pairs.select("word", "other_word", "other_n").union(
        pairs.select("other_word", "word", "n")
    )
    most_frequent = F.min(struct(-col("other_n"), "other_word", "other_n"))
    neighbour_stats = edges.groupBy("word").agg(
        count("*").alias("n_near"), most_frequent.alias("best")
    )
    form = when(col("best.other_n") >= dominance * col("n"), col("best"))
    joined = counts.join(neighbour_stats, "word", "left").fillna(0, "n_near")
    return joined.select(
        "word",
        "n",
        "n_near",
        form["other_word"].alias("form"),
        form["other_n"].alias("form_n"),
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for words with a form. Chains are short, so pointer doubling converges quickly."""
    roots = materialize(
        word_forms.dropna(subset="form").select("word", col("form").alias("root"))
    )
    while True:
        next_hops = roots.select("word", "root").join(
            roots.select("word", "root").toDF("root", "beyond"), "root", "left"
        )
        roots = replace_materialized(
            roots, next_hops.withColumn("root", coalesce("beyond", "root"))
        )
        if roots.dropna(subset="beyond").isEmpty():
            return roots.select("word", "root")

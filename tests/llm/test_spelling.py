import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col

from gatetally.llm.partenum import letter_vector, find_one_edit_pairs, signature_masks
from gatetally.llm.spelling import group_variants, extract_letter_runs
from gatetally.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpora import table, add_extra_columns


def create_words_df(spark, words):
    return table(spark, "word string", zip(words))


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def compute_reference_corrections(occurrences, min_length, min_count, dominance):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_candidates = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in best_candidates.items()
        if counts[candidate] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def generate_words(seed, count, alphabet="abé😀"):
    rng = Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(count)}
    )


@pytest.mark.parametrize(("partitions", "parts"), [(1, 3), (1, 4), (2, 3), (3, 1)])
def test_any_two_bit_flips_preserve_at_least_one_signature(partitions, parts):
    masks = signature_masks(2, partitions, parts)
    assert all(
        any(not mask & (1 << a | 1 << b) for mask in masks)
        for a, b in combinations(range(64), 2)
    )


def test_letter_vector_encodes_multiset_of_letters(spark):
    words_df = create_words_df(spark, ["listen", "silent", "listens", "lister"])
    vectors = dict(words_df.select("word", letter_vector(col("word"))).collect())
    assert [
        (vector ^ vectors["listen"]).bit_count() for vector in vectors.values()
    ] == [0, 0, 1, 2]


@pytest.mark.parametrize(
    "settings",
    [{}, {"partitions": 2, "parts": 3, "crowd": 3}],
    ids=["plain", "crowded"],
)
def test_similarity_join_returns_each_one_edit_pair_once(spark, settings):
    words = generate_words(0, 900)
    actual = collect_sorted_rows(
        find_one_edit_pairs(create_words_df(spark, words), **settings)
    )
    assert sorted(tuple(sorted(pair)) for pair in actual) == [
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    ]


def test_variant_groups_match_brute_force_comparison(spark):
    rng = Random(1)
    occurrences = [
        word
        for word in generate_words(1, 700)
        for _ in range(rng.choice([1, 2, 2, 4, 4, 8, 16, 32, 64]))
    ]
    expected = compute_reference_corrections(occurrences, 3, 2, 2)
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)
    assert (
        collect_sorted_rows(
            group_variants(
                create_words_df(spark, occurrences), min_length=3, dominance=2
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 5_000
    counts = {
        None: 3,
        "": 3,
        "short": 9,
        "lonesome": 1,
        long_word: 20,
        long_word[1:]: 2,
    }
    counts |= {"recieved": 2, "relieved": 20, "recieves": 20, "received": 500}
    words_df = add_extra_columns(
        create_words_df(spark, Counter(counts).elements()),
        "n",
        "form",
        "letters",
        "other_word",
    )
    assert collect_sorted_rows(group_variants(words_df)) == [
        (long_word, None, long_word, 20, 1, None),
        (long_word[1:], long_word, long_word, 2, 1, 20),
        ("received", None, "received", 500, 0, None),
        ("recieved", "recieves", "recieves", 2, 2, 20),
        ("recieves", None, "recieves", 20, 1, None),
        ("relieved", None, "relieved", 20, 1, None),
    ]
    assert collect_sorted_rows(group_variants(words_df.limit(0))) == []


def test_lowercases_only_ascii_letters(spark):
    texts_df = table(spark, "text string", [("Éa ÇB×c, d3e_Ωf",), ("",), (None,)])
    assert collect_sorted_rows(texts_df.select(extract_letter_runs(col("text")))) == [
        (None,),
        ([],),
        (["Éa", "Çb×c", "d", "e", "f"],),
    ]


def test_signatures_use_sort_merge_join_without_shuffle(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(
        "gatetally.llm.partenum.materialize_large", capture_plan_and_materialize
    )
    find_one_edit_pairs(create_words_df(spark, ["one", "ore"]))
    [plan] = plans
    assert len(re.findall(r"SortMergeJoin \[signature", plan)) == 2
    assert not re.search(r"partitioning\(\w*signature|Cartesian|NestedLoop", plan)

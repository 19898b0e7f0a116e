"""Find all word pairs at edit distance 1 using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

A word's multiset of letters is encoded as a bit vector with one dimension per (letter, occurrence) pair. An insertion
flips one bit and a substitution flips two. The dimensions are partitioned, and each signature omits as many parts as
there may be differing bits, so two words one edit apart share a signature. Words are joined on signature, and each
candidate pair is verified first by Hamming distance and then by edit distance.

Letter vectors cannot distinguish anagrams, which would dominate the candidates in a large vocabulary. A single edit
leaves either the first or second half of a word unchanged, so that half is added to the join key with no loss of recall.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    ceil,
    col,
    explode,
    left,
    levenshtein,
    lit,
    pmod,
    right,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from gatetally.scratch import materialize, materialize_large, release
from gatetally.session import overridden, get_parallelism

_DIMENSIONS = 60
_CROWD = 8_192


def find_one_edit_pairs(
    words: DataFrame, partitions: int = 1, parts: int = 4, crowd: int = _CROWD
) -> DataFrame:
    """Return unique row pairs whose ``word`` values are at edit distance 1, prefixing one side's columns with ``other_``.

    See ``signature_masks`` for ``partitions`` and ``parts``. ``crowd`` is the skew threshold: a word half shared by more
    than that many words is salted across tasks. None of these three parameters affects the result.
    """
    vectors = materialize(words.withColumn("letters", letter_vector(col("word"))))
    halves = _with_half_hashes(vectors, surplus=0)
    skewed_keys = materialize(
        halves.groupBy("half").count().where(col("count") > crowd)
    )
    salt_counts = skewed_keys.select("half", ceil(col("count") / crowd).alias("chunks"))

    substitutions, insertions = (
        _find_candidate_pairs(
            halves,
            _with_half_hashes(vectors, surplus),
            salt_counts,
            signature_masks(max_distance, partitions, parts),
            max_distance,
        )
        for surplus, max_distance in ((0, 2), (1, 1))
    )
    candidates = substitutions.where(col("word") < col("other_word")).union(insertions)
    verified = candidates.where(levenshtein("word", "other_word", 1) == 1)
    # Partition by word half only. Signatures are generated after the shuffle and never cross the network.
    with overridden(
        words.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        pairs = materialize_large(
            verified.select(
                *words.columns, *map(_other_column_name, words.columns)
            ).distinct()
        )
    release(vectors, skewed_keys)
    return pairs


def letter_vector(word: Column) -> Column:
    """Encode a word's letters as a bit vector in a long. Dimensions are XOR-folded, which never increases distances."""

    def make_state(letter: Column, occurrence: Column, bits: Column) -> Column:
        return struct(
            letter.alias("letter"), occurrence.alias("occurrence"), bits.alias("bits")
        )

    def add_letter(acc: Column, letter: Column) -> Column:
        occurrence = when(letter == acc["letter"], acc["occurrence"] + 1).otherwise(1)
        bit = call_function(
            "shiftleft",
            lit(1).cast("long"),
            pmod(F.hash(letter, occurrence), _DIMENSIONS),
        )
        return make_state(letter, occurrence, acc["bits"].bitwiseXOR(bit))

    return aggregate(
        sort_array(split(word, "")),
        make_state(lit(""), lit(0), lit(0).cast("long")),
        add_letter,
    )["bits"]


def signature_masks(max_distance: int, partitions: int, parts: int) -> list[int]:
    """Return one bitmask per signature. Vectors within Hamming distance ``max_distance`` match under at least one.

    The dimensions are split into ``partitions`` partitions of ``parts`` parts each. At least one partition has at most
    ``max_distance // partitions`` differing bits, so the masks cover every way to omit that many parts from a partition.
    """
    num_omitted = max_distance // partitions
    total_parts = partitions * parts
    if parts <= num_omitted:
        raise ValueError(
            f"{partitions} partitions need more than {num_omitted} parts each"
        )
    part_masks = [
        sum(1 << bit for bit in range(part_index, _DIMENSIONS, total_parts))
        for part_index in range(total_parts)
    ]
    by_partition = (
        part_masks[start : start + parts] for start in range(0, total_parts, parts)
    )
    return [
        sum(selected)
        for masks in by_partition
        for selected in combinations(masks, parts - num_omitted)
    ]


def _with_half_hashes(vectors: DataFrame, surplus: int) -> DataFrame:
    """Explode each word into two rows, hashing each ``half`` it may share with a word ``surplus`` letters shorter."""
    length = F.length("word") - surplus
    prefix_length = shiftright(length, 1)
    halves = (left("word", prefix_length), right("word", length - prefix_length))
    keys = (xxhash64(lit(side), length, half) for side, half in enumerate(halves))
    return vectors.withColumn("half", explode(array(*keys)))


def _find_candidate_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    salt_counts: DataFrame,
    masks: list[int],
    max_distance: int,
) -> DataFrame:
    """Return pairs that share a word half and a signature and are within Hamming distance ``max_distance``."""
    signatures = array(
        *(
            xxhash64("tile", lit(mask), col("letters").bitwiseAND(mask))
            for mask in masks
        )
    )

    def prepare_join_side(df: DataFrame, salt: Column) -> DataFrame:
        df = (
            df.join(salt_counts, "half", "left")
            .fillna(1, "chunks")
            .withColumn("chunk", salt)
        )
        df = df.withColumn("tile", xxhash64("half", "chunk")).drop(
            "half", "chunk", "chunks"
        )
        return df.repartition(get_parallelism(df.sparkSession), "tile").withColumn(
            "signature", explode(signatures)
        )

    # Salt skewed keys on the left side and replicate the right side for every salt value.
    left_df = prepare_join_side(left_df, pmod(xxhash64("word"), "chunks"))
    right_df = prepare_join_side(right_df, explode(sequence(lit(0), col("chunks") - 1)))
    right_df = right_df.toDF(*map(_other_column_name, right_df.columns))
    # Force a sort-merge join: Spark's size estimates ignore generators, so it would broadcast far more than it expects.
    joined = left_df.join(
        right_df.hint("merge"),
        [col(key) == col(_other_column_name(key)) for key in ("signature", "tile")],
    )
    return joined.where(
        bit_count(col("letters").bitwiseXOR(col("other_letters"))) <= max_distance
    )


def _other_column_name(name: str) -> str:
    return f"other_{name}"

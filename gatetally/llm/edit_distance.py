"""Column expressions for finding word sequences within a small edit distance of each other.

An edit inserts, deletes or replaces one word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)


def deletion_variants(sequences: DataFrame, max_edits: int) -> DataFrame:
    """Explode ``(rank, words, longest)`` into one ``(rank, variant)`` row per hashed deletion-neighbourhood member.

    A variant is the sequence with ``max_edits`` marked gaps, each of which deletes zero or one words. Two sequences
    are within ``max_edits`` if and only if they share a variant. Because the gaps are marked, *all* sequences sharing a
    variant are within that distance, so each only needs to be paired with the earliest one, not with the whole group.

    ``longest`` is an upper bound on the length of candidate matches, which limits the number of empty gaps to try.

    A variant's hash is the XOR of its words, each hashed with its position. Prefix XORs make this constant time
    per variant, regardless of sequence length.
    """
    # An empty gap shifts the following words by one position, so compute a prefix XOR for each possible shift.
    prefix_xors = array(
        *(_prefix_xor(col("words"), shift) for shift in range(max_edits + 1))
    )
    max_insertions = ((max_edits + col("longest") - size("words")) / 2).cast("int")
    state = sequences.select(
        "rank",
        prefix_xors.alias("totals"),
        size("words").alias("length"),
        max_insertions.alias("most_empty_gaps"),
    )
    state = state.withColumns(
        {"hash": lit(0).cast("long"), "resume": lit(0), "shift": lit(0)}
    )

    def hash_up_to(stop: Column) -> Column:
        prefix_xor = get("totals", "shift")
        return (
            col("hash")
            .bitwiseXOR(get(prefix_xor, "resume"))
            .bitwiseXOR(get(prefix_xor, stop))
        )

    for _ in range(max_edits):
        # Gap 2i is the empty gap before word i, and gap 2i + 1 deletes that word.
        state = state.withColumn(
            "gap", explode(sequence(2 * col("resume"), 2 * col("length")))
        )
        position = shiftright("gap", 1)
        deleted = col("gap") % 2
        state = state.where(
            (deleted == 1) | (col("shift") < col("most_empty_gaps"))
        ).withColumns(
            {
                "hash": hash_up_to(position),
                "resume": position + deleted,
                "shift": col("shift") + 1 - deleted,
            }
        )
    variant = xxhash64(hash_up_to(col("length")), col("length") + col("shift"))
    return state.select("rank", variant.alias("variant"))


def segment_keys(words: Column, max_edits: int, min_words: int) -> Column:
    """Return hashed blocking keys. Any two sequences of at least ``min_words`` words within ``max_edits`` share a key.

    Among ``max_edits + 1`` disjoint segments of the shorter sequence, at least one is unedited and appears in the other
    sequence at one of a few known positions (Li et al., "Pass-Join", 2011). Unused keys are null.
    """
    length = size(words)
    widths = [
        _quantize_width(((length - length_diff) / (max_edits + 1)).cast("int"))
        for length_diff in range(max_edits + 1)
    ]
    keys = []
    for length_diff, width in enumerate(widths):
        meets_min_length = length - length_diff >= min_words
        # The outer segments are anchored to the ends of the sequence, so their keys change only with the width.
        needs_outer_keys = (
            meets_min_length & (width != widths[length_diff - 1])
            if length_diff
            else meets_min_length
        )
        candidates = [
            (segment, start, needs_outer_keys)
            for segment, start in {0: lit(0), max_edits: length - width}.items()
        ]
        for segment in range(1, max_edits):
            remaining_segments = max_edits - segment
            shifts = range(
                max(-segment, length_diff - remaining_segments),
                min(segment, length_diff + remaining_segments) + 1,
            )
            candidates += [
                (segment, segment * width + shift, meets_min_length) for shift in shifts
            ]
        for segment, start, is_used in candidates:
            keys.append(
                when(is_used, xxhash64(lit(segment), F.slice(words, start + 1, width)))
            )
    return array(*keys)


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the edit distance between two arrays is at most ``max_edits``, in time linear in their length.

    For each edit count, track the furthest position in ``left`` reached on each alignment diagonal (Ukkonen, 1985).
    """

    def extend_match(start: Column, diagonal: Column) -> Column:
        suffixes = F.slice(left, start + 1, size(left)), F.slice(
            right, start + diagonal + 1, size(right)
        )
        matches = zip_with(*suffixes, lambda x, y: x.eqNullSafe(y))
        return (
            start + array_position(array_append(matches, False), False).cast("int") - 1
        )

    def advance_frontier(frontier: Column, edits: Column) -> Column:
        def advance_diagonal(_: Column, i: Column) -> Column:
            start = greatest(
                get(frontier, i - 1), get(frontier, i) + 1, get(frontier, i + 1) + 1
            )
            return when(
                F.abs(i - max_edits) <= edits, extend_match(start, i - max_edits)
            )

        return transform(frontier, advance_diagonal)

    initial_frontier = array_repeat(lit(-1), 2 * max_edits + 1)
    frontier = aggregate(
        sequence(lit(0), lit(max_edits)), initial_frontier, advance_frontier
    )
    return coalesce(
        get(frontier, size(right) - size(left) + max_edits) >= size(left), lit(False)
    )


def _quantize_width(width: Column) -> Column:
    """Round down to three significant bits, so that sequences of similar length usually share a segment width."""
    step = F.pow(2, floor(log2(greatest(width, lit(4)))) - 2).cast("int")
    return width - width % step


def _prefix_xor(words: Column, shift: int) -> Column:
    """Return an array whose element ``i`` is the XOR of the first ``i`` word hashes, using a stride-doubling scan."""
    hashes = transform(words, lambda word, i: xxhash64(word, i + shift))
    strides = F.filter(
        lit([2**power for power in range(31)]), lambda stride: stride < size(words)
    )

    def apply_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: x.bitwiseXOR(coalesce(get(acc, i - stride), lit(0)))
        )

    return array_prepend(aggregate(strides, hashes, apply_stride), lit(0).cast("long"))

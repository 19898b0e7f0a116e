"""Remove lines that duplicate an earlier line in the corpus, exactly or within a few word edits.

Near duplicates are found with a deletion-neighbourhood join: lines emit their variants as hashed join keys, and each
match is verified by edit distance. Two lossless steps keep that join small: exact duplicates are removed first, and
lines that share no segment with another line emit no variants, since they cannot have a near duplicate.

Only built-in Spark functions are used. Each group is partially aggregated with ``min`` before the shuffle and joined
back as a materialized table. This lets Spark split skewed joins, such as on a line or variant that occurs in a third
of all documents.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gatetally.llm.edit_distance import deletion_variants, segment_keys, within_edits
from gatetally.llm.identity import to_keyed_rows
from gatetally.operators.evaluation import with_columns_no_pushdown
from gatetally.scratch import materialize_large, release


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_words: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every document with duplicate lines removed from its text and counted in ``lines_removed``.

    Lines are split on ``\\n`` and compared as word sequences, ignoring whitespace differences. They are ordered by
    document id, then by position. A line is removed if any earlier line, even a removed one, has the same words, or if
    both have at least ``min_words`` words and an edit distance of at most ``max_edits``. Each near-duplicate candidate
    with ``n`` words generates about ``(2 * n) ** max_edits`` join keys.

    Blank lines are always kept and are not counted. Null and empty texts are unchanged, and long texts are not
    truncated. Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id and text are
    treated as one document and get the same result. Other columns are preserved, except that an existing
    ``lines_removed`` column is overwritten. Empty input produces an empty result.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    rows = to_keyed_rows(documents, id_col, text_col)
    text = col("row")[text_col]
    texts = rows.select("doc", text.alias("text"))

    sketches = materialize_large(_sketch_lines(texts, max_edits, min_words))
    lines = sketches.where(col("length") > 0)
    first_values = (first(name).alias(name) for name in ("length", "segments"))
    originals = materialize_large(
        lines.groupBy("hash", "check").agg(
            F.min("place").alias("place"), count("*").alias("copies"), *first_values
        )
    )
    candidates = _find_candidate_lines(originals, texts)
    duplicates = _exact_repeats(lines, originals).union(
        _find_near_duplicate_lines(candidates, max_edits)
    )
    removals = materialize_large(_group_by_document(duplicates))
    release(sketches, originals, candidates)

    removed_line_nos = coalesce("line_nos", array())
    cleaned_text = when(col("line_nos").isNull(), text).otherwise(
        _remove_lines(text, col("line_nos"))
    )
    result = (
        col("row")
        .withField(text_col, cleaned_text)
        .withField("lines_removed", size(removed_line_nos))
    )
    return (
        _look_up(rows, removals, ["doc"], "left")
        .select(result.alias("row"))
        .select("row.*")
    )


def _sketch_lines(texts: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return each line's position, word count, 128-bit hash of its words and segment keys, without the text."""
    # Prevent Spark's generated code from rehashing the full text for every line.
    texts = with_columns_no_pushdown(texts, {"key": col("doc")})
    lines = texts.select(
        col("key").alias("doc"),
        posexplode(split("text", "\n")).alias("line_no", "line"),
    )
    return lines.withColumn("words", _words(col("line"))).select(
        struct("doc", "line_no").alias("place"),
        size("words").alias("length"),
        xxhash64("words").alias("hash"),
        xxhash64(size("words"), "words").alias("check"),
        segment_keys(col("words"), max_edits, min_words).alias("segments"),
    )


def _exact_repeats(lines: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the positions of exact duplicate lines, excluding the first occurrence of each."""
    duplicated = originals.where(col("copies") > 1).select(
        "hash", "check", col("place").alias("first")
    )
    return (
        _look_up(lines, duplicated, ["hash", "check"])
        .where(col("place") != col("first"))
        .select("place")
    )


def _find_candidate_lines(originals: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the distinct lines that share a segment with another line, as ``(place, words, longest, rank)``.

    ``longest`` is the maximum word count among lines with one of those segments. ``rank`` increases with ``place``.
    """
    segments = originals.select(
        "place", "length", explode("segments").alias("segment")
    ).dropna(subset="segment")
    segment_stats = segments.groupBy("segment").agg(
        count("*").alias("count"), F.max("length").alias("longest")
    )
    shared_segments = materialize_large(
        segment_stats.where(col("count") > 1).drop("count")
    )
    by_doc = _look_up(segments, shared_segments, ["segment"]).groupBy("place.doc")
    doc_candidates = materialize_large(
        by_doc.agg(collect_set(struct("place.line_no", "longest")).alias("wanted"))
    )

    lines = with_columns_no_pushdown(
        _look_up(texts, doc_candidates, ["doc"]), {"lines": split("text", "\n")}
    )
    ranked = (
        lines.select("doc", "lines", inline("wanted"))
        .groupBy(
            struct("doc", "line_no").alias("place"),
            get("lines", "line_no").alias("line"),
        )
        .agg(F.max("longest").alias("longest"))
        .orderBy("place")
        .withColumn("rank", monotonically_increasing_id())
    )
    candidates = materialize_large(
        ranked.select("place", _words(col("line")).alias("words"), "longest", "rank")
    )
    release(shared_segments, doc_candidates)
    return candidates


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines that are within ``max_edits`` of an earlier line."""
    variants = deletion_variants(candidates, max_edits)
    rank_bounds = variants.groupBy("variant").agg(
        F.min("rank").alias("earliest"), F.max("rank").alias("latest")
    )
    shared_variants = materialize_large(
        rank_bounds.where(col("earliest") < col("latest")).drop("latest")
    )
    matches = _look_up(variants, shared_variants, ["variant"]).where(
        col("earliest") < col("rank")
    )

    earlier_lines = candidates.select(
        col("rank").alias("earliest"), col("words").alias("earlier_words")
    )
    pairs = (
        matches.select("rank", "earliest")
        .distinct()
        .join(earlier_lines, "earliest")
        .join(candidates, "rank")
    )
    verified = pairs.where(within_edits(col("words"), col("earlier_words"), max_edits))
    positions = materialize_large(verified.select("place"))
    release(shared_variants)
    return positions


def _group_by_document(positions: DataFrame) -> DataFrame:
    """Group line positions into ``(doc, line_nos)``. Each array is bounded by the document's line count."""
    return positions.groupBy("place.doc").agg(
        sort_array(collect_set("place.line_no")).alias("line_nos")
    )


def _look_up(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Run a sort-merge join, which can spill to disk. The lookup table has unique keys but its size is unbounded."""
    return rows.join(lookup.hint("merge"), on, how)


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(
            transform(remaining_line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per remaining line.
    return get(transform(array(split(text, "\n")), join_remaining_lines), 0)


def _words(line: Column) -> Column:
    # Fast path: splitting on a single character avoids a regex, and most lines contain no whitespace except spaces.
    has_other_whitespace = reduce(or_, map(line.contains, "\t\v\f\r"))
    return array_remove(
        when(has_other_whitespace, split(line, r"\s")).otherwise(split(line, " ")), ""
    )

"""Corpus-wide removal of near-duplicate lines using an exact set-similarity join.

With each line's tokens sorted in a global order, rarest first, two similar lines must share one of their first few
tokens (prefix filter), have similar sizes (length filter), and have enough tokens remaining from the first shared
one (positional filter; Xiao et al. 2008). Parity bitmaps further bound their difference (Sandes et al. 2020).
The filters have no false negatives, and matches are verified on the actual tokens. Only built-in expressions are used.

1. Deduplicate identical lines, keeping the first occurrence.
2. Semi-join to keep the prefix tokens with a candidate match. This stops at the first candidate and emits no pairs.
3. Compare lines with pivots: first the earliest line for each token, then growing samples of the unmatched lines,
   and finally all of them. Matched lines are not retested, so near duplicates take linear time.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.frames import join_salted
from tillwise.functions.tasks import task_count
from tillwise.llm.corpus import (
    DOCUMENT_KEY,
    as_fraction,
    hint_broadcast_if_small,
    select_keyed_texts,
    checkpoint_and_free_shuffles,
    settled_briefly,
    bind_once,
    join_document_results,
)

# Size of the token frequency hash table (one byte per slot): approximate slots per line, and min/max total slots.
RARITY_SLOTS_PER_LINE = 0.5
RARITY_SLOTS = (1 << 12, 1 << 24)
# Minimum and maximum number of lines per token-counting task.
COUNTED_LINES = (10_000, 1_000_000)
# A token is a hot key if it occurs in this fraction of lines, with the line count clamped to these bounds.
HOT_TOKEN_SHARE = 0.01
HOT_LINES = (1000, 1 << 22)
# Lines with more tokens than this would saturate a 64-bit bitmap, so they get a second one.
LONG_LINE = 80
# Growth factor of the pivot sample between rounds.
PIVOT_GROWTH = 256


def remove_similar_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Remove lines from `text` whose token set has at least this Jaccard `similarity` to that of an earlier line.

    Lines are split on line feeds and ordered by `doc_id`, then position. Tokens are lowercased and split on
    spaces, tabs and carriage returns. An earlier line counts as a match even if it is also removed.

    Returns all rows and columns, plus `n_lines` and `n_removed`. Blank lines are always kept. A null text has no
    lines and stays null; a text with all lines removed becomes empty. Null ids sort first. Duplicate rows get the
    same result, and different texts with the same id are ordered by a hash of the text.
    """
    threshold = as_fraction(similarity)
    texts = select_keyed_texts(documents)
    with settled_briefly(_distinct_lines(texts)) as hashed_lines:
        num_lines = hashed_lines.count()
        lines = checkpoint_and_free_shuffles(
            _with_prefixes(hashed_lines, num_lines, threshold)
        )
    entries = _find_candidate_entries(lines, num_lines, threshold)
    candidates = hint_broadcast_if_small(
        checkpoint_and_free_shuffles(entries.select("line").distinct())
    )
    locations = checkpoint_and_free_shuffles(
        lines.select("line", "place").join(candidates, "line")
    )
    entries = entries.join(hint_broadcast_if_small(locations), "line")
    duplicates = _find_duplicate_lines(
        checkpoint_and_free_shuffles(entries),
        _lookup_line_texts(locations, texts),
        threshold,
    )
    retained = lines.select("line", "place.*").join(
        hint_broadcast_if_small(duplicates), "line", "left_anti"
    )
    retained = retained.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list("line_no").alias("line_nos")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        def filter_lines(doc_lines: Column) -> Column:
            blank_line_nos = F.array_compact(
                F.transform(
                    doc_lines, lambda line, line_no: F.when(_is_blank(line), line_no)
                )
            )
            line_nos = F.sort_array(
                F.concat(F.coalesce(result["line_nos"], F.array()), blank_line_nos)
            )
            return F.struct(
                F.transform(line_nos, lambda line_no: doc_lines[line_no]).alias("kept"),
                F.size(doc_lines).alias("count"),
            )

        filtered = bind_once(_split_lines(F.col("text")), filter_lines)
        n_lines, n_kept = (
            F.greatest(count, F.lit(0)).cast("bigint")
            for count in (filtered["count"], F.size(filtered["kept"]))
        )
        return {
            "text": F.array_join(filtered["kept"], "\n"),
            "n_lines": n_lines,
            "n_removed": n_lines - n_kept,
        }

    return join_document_results(
        documents, retained, build_output_columns, sparse=False
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\r")) == ""


def _token_set(line: Column) -> Column:
    """Return a line's distinct tokens. Splitting on a single literal character avoids the regex engine."""
    normalized = F.when(
        line.contains("\t") | line.contains("\r"), F.regexp_replace(line, "[\t\r]", " ")
    ).otherwise(line)
    return F.array_except(F.split(F.lower(normalized), " "), F.lit([""]))


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct line's id (`line`), first occurrence (`place`) and hashed `tokens`."""
    lines = texts.select(
        *DOCUMENT_KEY,
        F.posexplode(_split_lines(F.col("text"))).alias("line_no", "text"),
    )
    by_hash = lines.filter(~_is_blank(F.col("text"))).groupBy(
        F.xxhash64("text"), F.hash("text")
    )
    first_occurrences = by_hash.agg(
        F.min(F.struct(*DOCUMENT_KEY, "line_no")).alias("place"),
        F.first("text").alias("text"),
    )
    hashes = F.transform(_token_set(F.col("text")), lambda token: F.hash(token))
    return first_occurrences.select(
        F.monotonically_increasing_id().alias("line"), "place", hashes.alias("tokens")
    )


def _build_token_frequency_table(lines: DataFrame, num_slots: int) -> DataFrame:
    """Return a single row with one byte per hash slot: the log-scaled number of lines containing its tokens.

    Hash collisions overestimate token frequency, which can add candidates but never drops a match.
    """
    counts = (
        lines.select(F.explode("tokens"))
        .groupBy(F.col("col").bitwiseAND(num_slots - 1).alias("id"))
        .count()
    )
    all_slots = counts.union(
        lines.sparkSession.range(num_slots).withColumn("count", F.lit(1))
    )
    paged = all_slots.withColumn("page", F.shiftright("id", 13)).repartition("page")
    log_counts = paged.groupBy("page", "id").agg(
        F.ceil(2 * F.log2(F.max("count"))).cast("tinyint").alias("levels")
    )

    def collect_sorted_by(key: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(key, "levels")))["levels"]

    return checkpoint_and_free_shuffles(
        log_counts.groupBy("page")
        .agg(collect_sorted_by("id").alias("levels"))
        .agg(F.flatten(collect_sorted_by("page")))
    )


def _with_prefixes(lines: DataFrame, num_lines: int, threshold: Fraction) -> DataFrame:
    """Replace each line's tokens with their count (`size`), parity bitmaps and a `prefix` of the rarest tokens.

    Each prefix token is encoded as its log count from `_build_token_frequency_table` times 2**32, plus its hash.
    """
    min_slots, max_slots = RARITY_SLOTS
    num_slots = min(
        max(1 << int(RARITY_SLOTS_PER_LINE * num_lines).bit_length(), min_slots),
        max_slots,
    )
    frequency_table = _build_token_frequency_table(
        lines.coalesce(task_count(lines, num_lines, *COUNTED_LINES)), num_slots
    )

    def to_sort_key(token: Column) -> Column:
        log_count = F.get("rarity", token.bitwiseAND(num_slots - 1)).cast("bigint")
        # Spark sorts an array much faster when its elements are non-nullable.
        return F.coalesce(F.shiftleft(log_count, 32) + token, F.lit(0))

    def build_parity_bitmap(tokens: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        one = F.lit(1).cast("bigint")
        return F.aggregate(
            tokens,
            zero,
            lambda bits, token: bits.bitwiseXOR(
                F.call_function("shiftleft", one, token)
            ),
        )

    size = F.size("tokens")
    max_mismatches = F.expr(
        f"int(size(tokens) * {(1 - threshold).numerator}L DIV {(1 - threshold).denominator})"
    )
    # Reference the table only once, so Spark reads it in place instead of copying it into every row.
    return lines.withColumn("rarity", frequency_table.scalar()).select(
        "line",
        "place",
        size.alias("size"),
        build_parity_bitmap(F.col("tokens")).alias("bits"),
        F.when(
            size > LONG_LINE,
            build_parity_bitmap(F.filter("tokens", lambda token: token < 0)),
        ).alias("half_bits"),
        F.slice(
            F.sort_array(F.transform("tokens", to_sort_key)), 1, max_mismatches + 1
        ).alias("prefix"),
    )


def _passes_candidate_filters(threshold: Fraction) -> Column:
    """Build the join condition for entries `a` and `b`. A matching pair satisfies it at its first shared token."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    half_xor = "coalesce(a.half_bits ^ b.half_bits, 0)"
    hamming_distance = (
        f"(bit_count({half_xor}) + bit_count({half_xor} ^ a.bits ^ b.bits))"
    )
    bitmap_filter = f"{denominator + numerator}L * {hamming_distance} <= {denominator - numerator}L * (a.size + b.size)"
    length_filter = "a.size <= b.longest AND b.size <= a.longest"
    return F.expr(
        f"a.token = b.token AND {length_filter} AND {bitmap_filter} AND a.line != b.line"
    )


def _find_candidate_entries(
    lines: DataFrame, num_lines: int, threshold: Fraction
) -> DataFrame:
    """Return the prefix token entries that pass the candidate filters against at least one other line.

    The length and positional filters are combined in `longest`, the largest line size that the tokens from this
    position onward could still match. Hot tokens are kept unchecked, since the join would skew all their lines
    into one task.
    """

    def semi_join_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.alias("a").join(
            right.alias("b"), _passes_candidate_filters(threshold), "left_semi"
        )

    numerator = threshold.numerator
    denominator = threshold.denominator
    prefixes = lines.select(
        "line",
        "size",
        "bits",
        "half_bits",
        F.posexplode("prefix").alias("position", "token"),
    )
    max_match_size = F.expr(
        f"(size - position) * {denominator + numerator}L DIV {numerator} - size"
    )
    entries = prefixes.withColumn("longest", max_match_size).drop("position")
    hot_log_count = int(
        2 * math.log2(min(max(HOT_TOKEN_SHARE * num_lines, HOT_LINES[0]), HOT_LINES[1]))
    )
    is_hot = F.col("token") > hot_log_count << 32
    # Entries late in a prefix can only match shorter lines, so every candidate pair has at least one early entry.
    is_early = F.col("longest") >= F.col("size")
    early, late = (
        entries.filter(~is_hot & condition) for condition in (is_early, ~is_early)
    )
    matching_early = checkpoint_and_free_shuffles(
        semi_join_candidates(early.union(late), early)
    )
    matching_late = semi_join_candidates(
        early, hint_broadcast_if_small(matching_early.filter(~is_early))
    )
    return checkpoint_and_free_shuffles(
        matching_early.union(matching_late).union(entries.filter(is_hot)).distinct()
    )


def _lookup_line_texts(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the `text` of each `line` in `locations`."""
    line_refs = locations.select("line", "place.*").groupBy(*DOCUMENT_KEY)
    line_refs = line_refs.agg(
        F.collect_list(F.struct("line", "line_no")).alias("wanted")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        def extract_lines(lines: Column) -> Column:
            return F.transform(
                result["wanted"],
                lambda ref: F.struct(ref["line"], lines[ref["line_no"]]),
            )

        return {
            "picked": F.when(
                result.isNotNull(),
                bind_once(_split_lines(F.col("text")), extract_lines),
            )
        }

    return checkpoint_and_free_shuffles(
        join_document_results(texts, line_refs, build_output_columns)
        .select(F.inline("picked"))
        .toDF("line", "text")
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each `line` in the materialized `pairs` whose exact Jaccard similarity to `earlier` meets `threshold`."""
    with_text = join_salted(pairs, texts, ["line"])
    with_both_texts = join_salted(
        with_text, texts.toDF("earlier", "theirs"), ["earlier"], keys_from=pairs
    )

    def is_similar(sets: Column) -> Column:
        overlap = F.size(F.array_intersect(sets[0], sets[1]))
        total_size = F.size(sets[0]).cast("bigint") + F.size(sets[1])
        return (
            overlap.cast("bigint") * (threshold.denominator + threshold.numerator)
            >= total_size * threshold.numerator
        )

    return with_both_texts.filter(
        bind_once(
            F.array(_token_set(F.col("text")), _token_set(F.col("theirs"))), is_similar
        )
    ).select("line")


def _find_duplicate_lines(
    entries: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ids of lines that match an earlier line."""

    def add_pivot_matches(matched: DataFrame, pivots: DataFrame) -> DataFrame:
        candidates = entries.alias("a").join(
            hint_broadcast_if_small(pivots).alias("b"),
            _passes_candidate_filters(threshold),
        )
        pairs = candidates.selectExpr(
            "if(a.place > b.place, a.line, b.line) AS line",
            "if(a.place > b.place, b.line, a.line) AS earlier",
        )
        pairs = checkpoint_and_free_shuffles(
            pairs.join(hint_broadcast_if_small(matched), "line", "left_anti").distinct()
        )
        return (
            matched
            if pairs.isEmpty()
            else checkpoint_and_free_shuffles(
                matched.union(_verify_pairs(pairs, texts, threshold).distinct())
            )
        )

    earliest = entries.groupBy("token").agg(
        F.min_by(F.struct(*entries.columns), "place").alias("entry")
    )
    matched = add_pivot_matches(
        entries.select("line").limit(0),
        checkpoint_and_free_shuffles(earliest.select("entry.*")),
    )
    unmatched = checkpoint_and_free_shuffles(
        entries.join(hint_broadcast_if_small(matched), "line", "left_anti")
    )
    max_lines_per_token = (
        unmatched.groupBy("token").count().agg(F.max("count")).first()[0] or 1
    )
    for power in reversed(
        range(1, math.ceil(math.log(max_lines_per_token, PIVOT_GROWTH)))
    ):
        matched = add_pivot_matches(
            matched,
            unmatched.filter(
                F.pmod(F.xxhash64("line"), F.lit(PIVOT_GROWTH**power)) == 0
            ),
        )
        unmatched = checkpoint_and_free_shuffles(
            unmatched.join(hint_broadcast_if_small(matched), "line", "left_anti")
        )
    return add_pivot_matches(matched, unmatched)

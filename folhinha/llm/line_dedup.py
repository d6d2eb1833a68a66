"""Fuzzy deduplication of lines across a corpus, using only DataFrame functions.

Lines are normalized and fingerprinted with SimHash. Fingerprints within a small Hamming distance
are paired by a join on pigeonhole blocks, and less similar lines by MinHash bands of their
character n-grams. All candidate pairs are verified by edit distance, and only the first occurrence
in each connected component is kept.

Exact duplicates are collapsed before any join. Candidate generation runs on fixed-width rows, and
text is compared only for lines that have a candidate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    arrays_overlap,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    pmod,
    posexplode,
    position,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from folhinha.llm.blocking import long_literal, pigeonhole_masks, with_chunks
from folhinha.llm.components import connected_components
from folhinha.llm.frames import document_key, join_narrow
from folhinha.llm.gram_bands import (
    find_unlinked_follower_pairs,
    find_leader_pairs,
    is_candidate_pair,
    find_shared_bands,
    compute_sketches,
)
from folhinha.llm.line_crowds import (
    assign_dense_groups,
    filter_multi_component_groups,
    find_links_within_groups,
)
from folhinha.plans.columns import compute_once
from folhinha.plans.lineage import materialize
from folhinha.plans.partitioning import repartition_for_explode
from folhinha.plans.reducing import deduplicate_by_id
from folhinha.plans.settings import eager_shuffle_cleanup

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]"
# Matches word separators, except for a single space, which needs no replacement.
_SEPARATOR_PATTERN = f"{_NON_WORD_PATTERN}(?:{_NON_WORD_PATTERN}+|(?<! ))"
_SIGN_BIT = 1 << 63
_SMALL_PAIR_COUNT = 100_000
_PROBE, _LONGEST_PIECE = 12, 1024
# Minimum line lengths at which the upper bound saves time, when matches are likely and unlikely.
_BOUND_LIKELY_FROM = 150
_BOUND_UNLIKELY_FROM = 2000


@dataclass(frozen=True)
class LineDedup:
    """Deduplicates lines whose edit similarity is at least ``min_similarity``.

    A line is normalized to its lowercased runs of letters and digits, joined by single spaces.
    Edit similarity is one minus the Levenshtein distance divided by the longer length.

    Lines are compared if the SimHashes of their distinct words are within ``max_bits``, or if
    they share a MinHash band. The probability of sharing a band is 98.6% when the Jaccard index
    of their n-grams is 0.5, and over 99.9% at 0.6 or above. Buckets with more than ``bucket_rows``
    SimHashes or lines are split.
    """

    max_bits: int = 3
    min_similarity: float = 0.8
    bucket_rows: int = 2048

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from ``text``, preserving all rows and columns of ``docs``.

        Lines are split on line feeds. The occurrence with the smallest ``doc_id`` (nulls first) and
        then line number is kept. Lines without a letter or digit are always kept, so a null or
        empty text is unchanged. A text that loses all its lines becomes empty, and long texts are
        never truncated. Rows with the same id and text count as one document and get the same
        result. Empty input returns an empty result.
        """
        return self._cut(docs).select("row.*")

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, deduplicated ``text``, the original ``n_lines`` and ``n_removed``."""
        n_lines = zeroifnull(array_size("lines"))
        n_removed = size("cut")
        return self._cut(docs.select("doc_id", "text")).select(
            "row.*", n_lines.alias("n_lines"), n_removed.alias("n_removed")
        )

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return ``(document, line)`` for every occurrence except the first in its component."""
        with eager_shuffle_cleanup(docs.sparkSession):
            # Duplicate rows would double-count SimHash votes. The struct makes the id null-safe.
            unique_docs = deduplicate_by_id(
                docs.select(struct("doc_id").alias("id"), "text"), "id"
            )
            return self._repeats(unique_docs.select("id.doc_id", "text"))

    def _repeats(self, docs: DataFrame) -> DataFrame:
        occurrences = materialize(_fingerprint_lines(docs), "lines")
        variants = materialize(
            occurrences.groupBy("print", "variant").agg(
                F.min("place").alias("place"), F.count("*").alias("copies")
            ),
            "line-variants",
        )
        components = self._components(docs, variants).toDF("variant", "component")
        duplicates = (
            join_narrow(variants, components, ["variant"])
            .filter((col("copies") > 1) | col("component").isNotNull())
            .withColumn("component", coalesce("component", "variant"))
        )
        first_by_component = duplicates.groupBy("component").agg(
            F.min("place").alias("first")
        )
        canonical = join_narrow(
            duplicates,
            materialize(first_by_component, "first-lines"),
            ["component"],
            "inner",
        )
        canonical = materialize(
            canonical.select("print", "variant", "first"), "kept-lines"
        )
        matched = join_narrow(occurrences, canonical, ["print", "variant"], "inner")
        return matched.filter(col("place") != col("first")).select("place.*")

    def _cut(self, docs: DataFrame) -> DataFrame:
        """Return the cleaned ``row``, its original ``lines`` and removed line numbers (``cut``)."""
        line_numbers = sort_array(collect_set("line")).alias("cut")
        keyed = docs.select(document_key().alias("document"), struct("*").alias("row"))
        cleaned = when(size("cut") > 0, array_join(_remove_lines("lines", "cut"), "\n"))
        return (
            keyed.join(
                self.repeats(docs).groupBy("document").agg(line_numbers),
                "document",
                "left",
            )
            .withColumns(
                {"cut": coalesce("cut", array()), "lines": split("row.text", "\n")}
            )
            .withColumn(
                "row", col("row").withField("text", cleaned.otherwise(col("row.text")))
            )
        )

    def _components(self, docs: DataFrame, variants: DataFrame) -> DataFrame:
        """Compute connected components of the variants (distinct normalized lines) in two passes.

        The first pass compares each line with the leader of its fingerprint and of each of its
        bands, and compares the leaders of near fingerprints with each other. This links a cluster
        of near-duplicates at linear cost. The second pass compares candidates that are still
        unconnected, so the result is the same as comparing all candidate pairs. Within dense
        groups, it does so without materializing the pairs.
        """
        fingerprints = materialize(variants.groupBy("print").count(), "line-prints")
        self_pairs = fingerprints.filter(col("count") > 1).select(
            "print", col("print").alias("other")
        )
        near = materialize(
            self._near_prints(fingerprints.select("print")).union(self_pairs),
            "near-prints",
        )
        candidates = materialize(
            _get_candidate_variants(variants, near), "suspect-lines"
        )
        sketches = materialize(
            compute_sketches(_get_distinct_variants(docs), self.min_similarity),
            "line-sketches",
        )
        shared_bands = find_shared_bands(sketches)
        # Comparing a pair shuffles three lines, so a batch takes about as much disk as the corpus.
        batch_size = max(variants.count() // 3, _SMALL_PAIR_COUNT)

        def materialize_pairs(
            simhash_pairs: DataFrame, band_pairs: list[DataFrame]
        ) -> DataFrame:
            materialized = [
                materialize(part.distinct(), "band-pairs") for part in band_pairs[1:]
            ]
            return materialize(
                _union_all([simhash_pairs, band_pairs[0], *materialized]).distinct(),
                "line-pairs",
            )

        def verify_in_batches(
            pairs: DataFrame, texts: DataFrame, bound_min_length: int
        ) -> DataFrame:
            if not (pair_count := pairs.count()):
                return pairs
            num_batches = math.ceil(pair_count / batch_size)
            batch_id = pmod(xxhash64("a", "b"), lit(num_batches))
            batches = (pairs.filter(batch_id == n) for n in range(num_batches))
            links = (
                self._verified(batch, texts, bound_min_length) for batch in batches
            )
            return _union_all(materialize(batch, "line-links") for batch in links)

        band_leader_pairs = [
            find_leader_pairs(part, sketches, self.min_similarity)
            for part in shared_bands
        ]
        pairs = materialize_pairs(_leader_pairs(candidates, near), band_leader_pairs)
        texts = _with_variant_text(docs, variants, _paired_variants(pairs))
        components = connected_components(
            verify_in_batches(pairs, texts, _BOUND_LIKELY_FROM)
        )

        memberships = materialize(
            _group_memberships(
                components, assign_dense_groups(_union_all(shared_bands))
            ),
            "line-homes",
        )
        pairs = materialize_pairs(
            _unconnected_candidate_pairs(candidates, near, memberships),
            [
                find_unlinked_follower_pairs(
                    part, sketches, memberships, self.min_similarity
                )
                for part in shared_bands
            ],
        )
        dense_groups = materialize(
            filter_multi_component_groups(memberships.filter(isnotnull("crowd"))),
            "crowded-lines",
        )
        texts = _with_variant_text(
            docs,
            variants,
            _paired_variants(pairs).union(dense_groups.select("variant")),
        )
        new_links = verify_in_batches(pairs, texts, _BOUND_UNLIKELY_FROM)
        if not dense_groups.isEmpty():
            members = join_narrow(sketches, dense_groups, ["variant"], "inner")
            group_links = self._crowd_links(
                members.join(texts.hint("merge"), "variant")
            )
            new_links = new_links.union(materialize(group_links, "crowd-links"))
        return (
            components
            if new_links.isEmpty()
            else connected_components(new_links.union(components))
        )

    def _near_prints(self, fingerprints: DataFrame) -> DataFrame:
        """Return unique pairs ``(print, other)`` of distinct fingerprints within ``max_bits``."""
        masks = pigeonhole_masks(
            self.max_bits, fingerprints.count(), _contiguous_block_masks
        )
        masks = [long_literal(mask) for mask in masks]
        blocks = posexplode(array(*(col("print").bitwiseAND(mask) for mask in masks)))
        bucketed = fingerprints.select("print", blocks.alias("mask", "block"))
        bucketed = bucketed.select(
            "print", "mask", F.hash("mask", "block").alias("cell")
        )
        bucketed = with_chunks(bucketed, "print", self.bucket_rows)
        chunk_ids = explode(sequence(lit(0), col("pieces") - 1)).alias("piece")
        replicated = bucketed.select(
            col("print").alias("other"), "mask", "cell", chunk_ids
        )
        diff_bits = col("print").bitwiseXOR(col("other"))
        first_mask = coalesce(
            *(when(diff_bits.bitwiseAND(mask) == 0, n) for n, mask in enumerate(masks))
        )
        return (
            bucketed.join(replicated, ["cell", "mask", "piece"])
            .filter(bit_count(diff_bits) <= self.max_bits)
            .filter((col("print") < col("other")) & (col("mask") == first_mask))
            .select("print", "other")
        )

    def _verified(
        self, pairs: DataFrame, candidates: DataFrame, bound_min_length: int
    ) -> DataFrame:
        """Return the variant pairs ``(a, b)`` that meet the similarity threshold."""
        texts = candidates.select("variant", "wording")
        text_pairs = pairs.join(texts.toDF("a", "left"), "a").join(
            texts.toDF("b", "right"), "b"
        )
        is_similar = self._similar("left", "right", bound_min_length)
        compared = compute_once(
            repartition_for_explode(text_pairs, "a", "b"), similar=is_similar
        )
        return compared.filter(col("similar")).select("a", "b")

    def _crowd_links(self, members: DataFrame) -> DataFrame:
        """Return component pairs ``(a, b)`` linked by similar candidates within a dense group."""
        is_simhash_candidate = (
            bit_count(col("one.print").bitwiseXOR(col("other.print"))) <= self.max_bits
        )
        is_band_candidate = is_candidate_pair(
            "one.outline", "other.outline", self.min_similarity
        )
        is_band_candidate &= arrays_overlap("one.bands", "other.bands")
        is_similar = self._similar("one.wording", "other.wording", _BOUND_UNLIKELY_FROM)
        return find_links_within_groups(
            members,
            when(is_simhash_candidate | is_band_candidate, is_similar),
            self.bucket_rows,
        )

    def _similar(self, left: str, right: str, bound_min_length: int) -> Column:
        """Check whether two normalized lines meet the similarity threshold.

        At ``bound_min_length`` characters or more, an edit distance upper bound is tried first.
        """
        max_length = greatest(length(left), length(right))
        max_edits = floor(max_length * (1 - self.min_similarity) + 1e-9).cast("int")
        upper_bound = piecewise_distance(
            left, right, least(2 * max_edits, lit(_LONGEST_PIECE))
        )
        distance = call_function("levenshtein", col(left), col(right), max_edits)
        return ((max_length >= bound_min_length) & (upper_bound <= max_edits)) | (
            distance >= 0
        )


def piecewise_distance(
    left: str = "left",
    right: str = "right",
    max_segment_length: Column | int = _LONGEST_PIECE,
) -> Column:
    """Return an upper bound on the edit distance by summing the distances of aligned segments.

    Both strings are split wherever a probe substring of ``left`` matches nearby in ``right``. A
    segment longer than ``max_segment_length`` characters costs its full length.
    """

    def make_state(*values: Column) -> Column:
        names = "left", "right", "cost", "longest"
        return struct(*(value.alias(name) for value, name in zip(values, names)))

    def add_segment_cost(state: Column, *ends: Column) -> Column:
        starts = state["left"], state["right"]
        lengths = [end - start for start, end in zip(starts, ends)]
        left_segment, right_segment = map(substring, (left, right), starts, lengths)
        max_length = greatest(*lengths)
        edits = when(max_length > state["longest"], max_length).when(
            left_segment == right_segment, 0
        )
        return state["cost"] + edits.otherwise(levenshtein(left_segment, right_segment))

    def advance(state: Column, pos: Column) -> Column:
        match_pos = position(substring(left, pos, _PROBE), col(right), state["right"])
        # A distant match is usually spurious and would misalign all later segments.
        max_pos = state["right"] + 2 * (pos - state["left"]) + 4 * _PROBE
        return aggregate(
            F.filter(array(match_pos), lambda match: (match > 0) & (match <= max_pos)),
            state,
            lambda acc, match: make_state(
                pos, match, add_segment_cost(acc, pos, match), acc["longest"]
            ),
        )

    ends = length(left) + 1, length(right) + 1
    # Every probe scans the lines from the start, so long lines are probed less densely.
    step = least(sqrt(ends[0]).cast("int") + _PROBE, lit(_LONGEST_PIECE // 4))
    probe_positions = sequence(lit(1), greatest(ends[0] - _PROBE, lit(1)), step)
    initial_state = make_state(lit(1), lit(1), lit(0), lit(max_segment_length))
    return aggregate(
        probe_positions,
        initial_state,
        advance,
        lambda state: add_segment_cost(state, *ends),
    )


def with_simhash(
    df: DataFrame, hash_fn: Callable[[Column], Column] = lambda h: h
) -> DataFrame:
    """Replace the ``hashes`` array with ``print``, its SimHash (bitwise majority).

    The other columns must uniquely identify the row. A code-generated aggregate sums the bit votes
    into eight longs of eight counters each. The few rows that would overflow those counters are
    summed in place with wider ones, which is several times slower. If ``hash_fn`` is given, the
    array holds raw values, which are then also hashed in generated code.
    """
    count = col("hash_count")
    hashes = col("hashes")

    def compute_in_place(lane_bits: int) -> Column:
        def sum_votes(offset: int) -> Column:
            zero = lit(0).cast("long")
            return aggregate(
                "many", zero, lambda acc, h: acc + _pack_bit_votes(h, offset, lane_bits)
            )

        return _majority_bits(map(sum_votes, range(lane_bits)), count, lane_bits)

    is_short = count <= 250
    long_array_simhash = when(count > 65_000, compute_in_place(32)).when(
        ~is_short, compute_in_place(16)
    )
    keys = df.drop("hashes").columns
    vote_sums = {
        f"votes_{offset}": F.sum(_pack_bit_votes(col("hash"), offset, 8))
        for offset in range(8)
    }
    long_array_hashes = when(~is_short, transform(hashes, hash_fn))
    with_counts = df.withColumn("hash_count", size(hashes)).withColumn(
        "many", long_array_hashes
    )
    return (
        compute_once(with_counts, of_long=long_array_simhash)
        .select(
            *keys, count, "of_long", explode_outer(when(is_short, hashes)).alias("hash")
        )
        .withColumn("hash", hash_fn(col("hash")))
        .groupBy(*keys, count, "of_long")
        .agg(*(total.alias(name) for name, total in vote_sums.items()))
        .select(
            *keys,
            coalesce("of_long", _majority_bits(map(col, vote_sums), count, 8)).alias(
                "print"
            ),
        )
    )


def _lane_ones(lane_bits: int) -> int:
    return sum(1 << bit for bit in range(0, 64, lane_bits))


def _pack_bit_votes(hash_: Column, offset: int, lane_bits: int) -> Column:
    """Pack one hash bit into each lane, biasing the top lane by -0.5 so sums do not overflow."""
    bits = shiftrightunsigned(hash_, offset).bitwiseAND(_lane_ones(lane_bits))
    return bits - (_SIGN_BIT >> lane_bits)


def _majority_bits(totals: Iterable[Column], count: Column, lane_bits: int) -> Column:
    """Return the majority bits from sums of ``_pack_bit_votes``.

    Each lane is biased so that a majority sets its top bit.
    """
    ones = _lane_ones(lane_bits)
    sign = long_literal(_SIGN_BIT)
    bias = (ones * (2 ** (lane_bits - 1) - 1 - shiftright(count, 1))).bitwiseXOR(sign)
    bias += count * long_literal(_SIGN_BIT >> lane_bits)
    bits = lit(0)
    for offset, total in enumerate(totals):
        majority = shiftrightunsigned((total + bias).bitwiseXOR(sign), lane_bits - 1)
        bits = bits.bitwiseOR(shiftleft(majority.bitwiseAND(ones), offset))
    return bits


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def _contiguous_block_masks(count: int) -> list[int]:
    return [(1 << 64 * (n + 1) // count) - (1 << 64 * n // count) for n in range(count)]


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select(document_key().alias("document"), "text")
    lines = keyed.select(
        "document", posexplode(split("text", "\n")).alias("line", "content")
    )
    return lines.select(struct("document", "line").alias("place"), "content")


def _fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return ``(place, variant, print)`` for every line that contains a word."""
    # Flat keys keep the aggregate on its fast path.
    flattened = _normalize_lines(docs).select(
        "place.document.*",
        "place.line",
        "variant",
        array_distinct(split("wording", " ")).alias("hashes"),
    )
    location = struct(struct("doc_id", "text_hash").alias("document"), "line")
    fingerprinted = with_simhash(flattened, lambda word: xxhash64(word))
    return fingerprinted.select(location.alias("place"), "variant", "print")


def _normalize_content() -> Column:
    return trim(regexp_replace(lower("content"), _SEPARATOR_PATTERN, " "))


def _normalize_lines(docs: DataFrame) -> DataFrame:
    """Return ``(place, variant, wording)`` for every line that contains a word."""
    normalized = compute_once(
        _explode_lines(docs), wording=_normalize_content()
    ).filter(col("wording") != "")
    return normalized.select("place", xxhash64("wording").alias("variant"), "wording")


def _get_distinct_variants(docs: DataFrame) -> DataFrame:
    """Return one ``(variant, wording)`` row per variant, partitioned by ``variant``."""
    return _normalize_lines(docs).drop("place").dropDuplicates(["variant"])


def _get_candidate_variants(variants: DataFrame, near: DataFrame) -> DataFrame:
    """Return ``(print, variant)`` for variants that have a SimHash candidate."""
    fingerprints = near.select(
        explode(array("print", "other")).alias("print")
    ).distinct()
    candidates = join_narrow(
        variants, materialize(fingerprints, "suspect-prints"), ["print"], "inner"
    )
    return candidates.select("print", "variant")


def _paired_variants(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("a", "b")).alias("variant"))


def _with_variant_text(
    docs: DataFrame, variants: DataFrame, variant_ids: DataFrame
) -> DataFrame:
    """Materialize ``(variant, print, wording)`` for the variants in ``variant_ids``."""
    locations = variants.join(variant_ids.distinct(), "variant").select(
        "place", "variant", "print"
    )
    lines = join_narrow(
        _explode_lines(docs), materialize(locations, "line-places"), ["place"], "inner"
    )
    texts = lines.select("variant", "print", _normalize_content().alias("wording"))
    return materialize(texts, "paired-lines")


def _group_memberships(components: DataFrame, dense_groups: DataFrame) -> DataFrame:
    """Return ``(variant, component, crowd)`` for variants that are linked or in a dense group."""
    memberships = components.toDF("variant", "component").join(
        dense_groups, "variant", "full"
    )
    return memberships.withColumn("component", coalesce("component", "variant"))


def _leader_pairs(candidates: DataFrame, near: DataFrame) -> DataFrame:
    leaders = materialize(
        candidates.groupBy("print").agg(F.min("variant").alias("a")), "leaders"
    )
    member_pairs = candidates.join(leaders, "print").select(
        "a", col("variant").alias("b")
    )
    leader_pairs = near.join(leaders, "print").join(leaders.toDF("other", "b"), "other")
    return member_pairs.union(leader_pairs.select("a", "b")).filter(
        col("a") != col("b")
    )


def _unconnected_candidate_pairs(
    candidates: DataFrame, near: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return candidate pairs that share neither a component nor a dense group.

    Components and groups are paired first, then expanded to their lines.
    """
    members = (
        join_narrow(candidates, memberships, ["variant"])
        .withColumn("component", coalesce("component", "variant"))
        .select("print", "component", coalesce("crowd", "component"), "variant")
    )
    left_keys = ["print", "component", "crowd"]
    right_keys = ["other", "rival", "rival_crowd"]
    groups = materialize(
        members.toDF(*left_keys, "a").select(*left_keys).distinct(), "line-families"
    )
    group_pairs = (
        near.join(groups, "print")
        .join(groups.toDF(*right_keys), "other")
        .filter(
            (col("component") != col("rival")) & (col("crowd") != col("rival_crowd"))
        )
        .filter((col("print") != col("other")) | (col("component") < col("rival")))
    )
    left_expanded = repartition_for_explode(
        group_pairs.join(members.toDF(*left_keys, "a"), left_keys), "a"
    )
    return left_expanded.join(members.toDF(*right_keys, "b"), right_keys).select(
        "a", "b"
    )


def _remove_lines(lines: str, line_numbers: str) -> Column:
    """Remove the lines at the sorted ``line_numbers`` by concatenating the slices between them."""
    lower_bounds = concat(array(lit(-1)), line_numbers)
    upper_bounds = concat(line_numbers, array(size(lines)))
    return flatten(
        zip_with(
            lower_bounds, upper_bounds, lambda a, b: F.slice(lines, a + 2, b - a - 1)
        )
    )

"""MinHash LSH over character n-grams, for finding similar lines that are many edits apart.

Each of the 96 permutations XORs the n-gram hashes with a fixed mask. Two lines share a MinHash
value with probability equal to their Jaccard index, without hashing each n-gram 96 times.
"""

from __future__ import annotations

from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    encode,
    explode,
    expr,
    first,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    repeat,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
)

from folhinha.plans.lineage import materialize
from folhinha.plans.partitioning import repartition_for_explode

_BANDS, _BAND_ROWS = 32, 3
_SIGNATURE_POSITIONS = list(product(range(_BANDS), range(_BAND_ROWS)))
# Maps minimum line length to (n-gram size, hashes per n-gram). A single edit would change most
# long n-grams in a short line, while long lines share short n-grams by chance. With fewer hashes
# than masks, many masks would select the same hash.
_NGRAM_PARAMS_BY_LENGTH = {0: (2, 32), 15: (3, 12), 25: (4, 7), 50: (6, 4), 100: (8, 1)}
# Masks are evenly spaced. Each band row steps through its third of them with a different stride,
# so no two bands have adjacent masks in more than one row.
_STRIDES = (1, 7, 13)
# Hashes with equal high bits are ordered only by a mask's low bits, and the 96 masks have just 12
# low-bit patterns. So each n-gram updates 12 minima in its bin, and a line's bins yield all 96.
_LOW_BITS = 29
# Unrelated lines match on about 24 of the 96 two-bit MinHashes, versus 53 at a Jaccard of 0.4.
_MIN_MATCHING_MINHASHES = 38
_PACKED_MINHASH_COLUMNS = [f"marks_{row}" for row in range(_BAND_ROWS)]
_FEW_SKETCHES, _BANDS_PER_PART = 100_000, 8


def compute_sketches(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Compute ``bands`` and ``outline`` for each ``(variant, wording)`` from all its n-grams.

    ``outline`` holds the line length and two bits of each MinHash value. A line gets one row for
    its own n-gram ``size`` and one for each other size used by longer lines it could match.
    """
    names = [
        [f"least_{band}_{row}" for row in range(_BAND_ROWS)] for band in range(_BANDS)
    ]
    low_masks = {
        _permutation_mask(band, row) % (1 << _LOW_BITS)
        for band, row in _SIGNATURE_POSITIONS
    }
    bin_minima = (
        expr(f"min(gram ^ {mask}) AS low_{mask}") for mask in sorted(low_masks)
    )
    minhashes = (
        _minhash(_permutation_mask(band, row)).alias(names[band][row])
        for band, row in _SIGNATURE_POSITIONS
    )
    bands = array(*(F.hash(*band) for band in names))
    packed_minhashes = (
        _pack_minhashes(row).alias(name)
        for name, row in zip(_PACKED_MINHASH_COLUMNS, zip(*names))
    )
    # Every n-gram looks up its bin, so pack the three grouping fields into one key for speed.
    bin_key = expr(
        f"(bigint(length) << 16) | (size << 8) | (gram >>> {_LOW_BITS}) AS key"
    )
    return (
        _explode_ngram_hashes(lines, min_similarity)
        .groupBy("variant", bin_key)
        .agg(*bin_minima)
        .selectExpr("*", "int(key >> 16) AS length", "int((key >> 8) & 255) AS size")
        .groupBy("variant", "size", "length")
        .agg(*minhashes)
        .select("variant", "size", struct("length", *packed_minhashes), bands)
        .toDF("variant", "size", "outline", "bands")
    )


def find_shared_bands(sketches: DataFrame) -> list[DataFrame]:
    """Return ``(band, variant, lines)`` for bands shared by multiple lines, in disjoint batches.

    A line's exploded bands are larger than its text, so one batch of bands is shuffled at a time.
    """
    batch_size = _BANDS if sketches.count() <= _FEW_SKETCHES else _BANDS_PER_PART
    batches = []
    for start in range(0, _BANDS, batch_size):
        prefix = shiftleft(col("pos") + start, 8) + col("size")
        band_key = shiftleft(prefix.cast("long"), 32) + (1 << 31) + col("col")
        shared_bands = (
            sketches.select(
                "variant", "size", posexplode(F.slice("bands", start + 1, batch_size))
            )
            .select(band_key.alias("band"), "variant")
            .withColumn("lines", count("*").over(Window.partitionBy("band")))
            .filter(col("lines") > 1)
        )
        batches.append(materialize(shared_bands, "line-bands"))
    return batches


def find_leader_pairs(
    bands: DataFrame, sketches: DataFrame, min_similarity: float
) -> DataFrame:
    """Return candidate pairs ``(a, b)`` of each band's leader (lowest variant) and a follower."""
    window = (
        Window.partitionBy("band")
        .orderBy("b")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _get_band_members(bands, sketches.select("variant", "size", "outline"))
        .toDF("b", "band", "right")
        .withColumns(
            {"a": first("b").over(window), "left": first("right").over(window)}
        )
        .filter(
            (col("a") != col("b")) & is_candidate_pair("left", "right", min_similarity)
        )
        .select("a", "b")
    )


def find_unlinked_follower_pairs(
    bands: DataFrame, sketches: DataFrame, memberships: DataFrame, min_similarity: float
) -> DataFrame:
    """Return candidate pairs ``(a, b)`` of a band's followers in different components and clusters.

    ``memberships`` has ``(variant, component, crowd)`` for lines in a component or a cluster
    (``crowd``). Pairs are filtered in the join that generates them, so chance collisions are never
    shuffled. A band's largest cluster or component appears on only one side of the join, which
    avoids joining it with itself.
    """
    signatures = (
        sketches.select("variant", "size", "outline")
        .join(memberships, "variant", "left")
        .withColumn("component", coalesce("component", "variant"))
        .withColumn("crowd", coalesce("crowd", "component"))
    )
    band_window = Window.partitionBy("band")
    cluster_window = Window.partitionBy("band", "crowd")
    band_stats = {
        "leader": F.min("variant").over(band_window),
        "largest": F.max("family").over(band_window),
    }
    followers = (
        repartition_for_explode(_get_band_members(bands, signatures), "band")
        .withColumn("family", struct(count("*").over(cluster_window), "crowd"))
        .withColumns(band_stats)
        .filter(col("variant") != col("leader"))
    )
    columns = "band", "variant", "outline", "family", "component"
    left_df = followers.filter(col("family") != col("largest")).select(*columns)
    right_df = followers.select(*columns).toDF(
        "band", "b", "right", "rival", "rival_component"
    )
    return (
        left_df.toDF("band", "a", "left", "family", "component")
        .join(right_df.hint("merge"), "band")
        .filter(col("component") != col("rival_component"))
        .filter(
            is_candidate_pair("left", "right", min_similarity)
            & (col("family") < col("rival"))
        )
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    )


def is_candidate_pair(left: str, right: str, min_similarity: float) -> Column:
    """Check two ``outline`` columns for compatible lengths and above-chance MinHash agreement."""
    diff_bits = (
        col(left)[name].bitwiseXOR(col(right)[name]) for name in _PACKED_MINHASH_COLUMNS
    )
    mismatches = sum(
        bit_count(
            bits.bitwiseOR(shiftrightunsigned(bits, 1)).bitwiseAND(0x5555555555555555)
        )
        for bits in diff_bits
    )
    lengths = f"{left}.length", f"{right}.length"
    lengths_compatible = least(*lengths) >= greatest(*lengths) * min_similarity - 1e-9
    return lengths_compatible & (
        _BANDS * _BAND_ROWS - mismatches >= _MIN_MATCHING_MINHASHES
    )


def _explode_ngram_hashes(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Explode lines into one row per hash (``gram``) of each n-gram."""
    length, size = col("length"), col("size")
    ngram_params = (
        when(
            (length >= start * min_similarity - 1e-9) & (length < end),
            lit([*_NGRAM_PARAMS_BY_LENGTH[start]]),
        )
        for start, end in pairwise((*_NGRAM_PARAMS_BY_LENGTH, 1 << 31))
    )
    padding = repeat(lit(" "), shiftright(size, 1))
    ngram_hash = F.hash(substring("units", col("start"), col("width")), "turn")
    return (
        lines.withColumn("length", F.length("wording"))
        .withColumn("kind", explode(array(*ngram_params)))
        .filter(isnotnull("kind"))
        .withColumn("size", get("kind", 0))
        # Fixed-width bytes are sliced in constant time, whereas a string is scanned from the start.
        .withColumn("units", encode(concat(padding, "wording", padding), "UTF-16BE"))
        .withColumns({"width": 2 * size, "last": F.length("units") - 2 * size + 1})
        .withColumn("turn", explode(sequence(lit(1), get("kind", 1))))
        .withColumn("start", explode(sequence(lit(1), "last", lit(2))))
        .select("variant", "size", "length", ngram_hash.alias("gram"))
    )


def _permutation_mask(band: int, row: int) -> int:
    mask_idx = row * _BANDS + band * _STRIDES[row] % _BANDS
    return ((2 * mask_idx + 1) << 31) // (_BANDS * _BAND_ROWS) - (1 << 31)


def _minhash(mask: int) -> Column:
    low_mask = mask % (1 << _LOW_BITS)
    return expr(f"min(low_{low_mask} ^ {mask - low_mask})")


def _get_band_members(bands: DataFrame, signatures: DataFrame) -> DataFrame:
    """Join each ``(variant, band)`` to the line's ``signatures`` row at the band's n-gram size."""
    with_size = bands.withColumn(
        "size", shiftright("band", 32).bitwiseAND(255).cast("int")
    )
    # Force a sort-merge join, or Spark would underestimate this narrow table and broadcast it.
    return with_size.join(signatures.hint("merge"), ["variant", "size"]).drop(
        "size", "lines"
    )


def _pack_minhashes(columns: tuple[str, ...]) -> Column:
    return expr(
        " | ".join(f"shiftleft({name} & 3L, {2 * i})" for i, name in enumerate(columns))
    )

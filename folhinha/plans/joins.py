"""Skew-aware joins between a large fact table and a dimension that grows with it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log2,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from folhinha.plans.partitioning import get_shuffle_partitions, repartition_for_explode

_SALT = "_salt"
_COMPRESSION_RATIO = 4
_SAMPLE_FRACTION = 0.01
_SALT_BUCKETS_PER_TASK = 4


def fits_broadcast(*dfs: DataFrame) -> bool:
    """Whether ``parts`` together are within ``spark.sql.autoBroadcastJoinThreshold``. Runs no job.

    Spark's estimate follows file sizes and overstates joins, but it does not see rows multiplied
    by ``explode``, so it must not be asked about those.
    """
    threshold = dfs[0].sparkSession._jconf.autoBroadcastJoinThreshold()
    sizes = (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() for df in dfs
    )
    return sum(int(str(size)) for size in sizes) <= threshold


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to ``dimension`` with a broadcast join if it fits, otherwise a salted join."""
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(keys), how)
    return salted_join(facts, dimension, keys, how)


def size_aware_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    row_bytes: Column,
    unpack: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Left join to a stored dimension like ``lookup_join``, also checking its in-memory size.

    ``row_bytes`` is a row's size in memory after ``unpack``. This can far exceed its size on disk,
    so a job sums it. The session's broadcast threshold is meant for compressed files, so the
    in-memory size is compared against a fixed multiple of it.
    """
    threshold = (
        _COMPRESSION_RATIO * facts.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    size_df = dimension.agg(zeroifnull(F.sum(row_bytes)))
    if fits_broadcast(dimension) and size_df.first()[0] <= threshold:
        unpacked = unpack(dimension) if unpack else dimension
        return facts.join(broadcast(unpacked), list(keys), "left")
    return salted_join(facts, dimension, keys, unpack=unpack)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    unpack: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting skewed keys into buckets smaller than a task.

    Spark's skew join optimization does not apply when the next step groups by the join key or the
    dimension is an aggregate, which are the usual cases here. Only the dimension rows of skewed
    keys are replicated. ``unpack`` adds large columns to the dimension after its shuffle.

    The salt is derived from the input partition ID. Unlike a row hash it also spreads exact
    duplicates, and unlike a random number it is deterministic across task retries.
    """
    if how not in ("inner", "left"):
        raise ValueError("a salted join is either 'inner' or 'left'")
    # Cast to the dimension's key types: equal keys only hash equally if their types match.
    key_hash = xxhash64(
        *(col(key).try_cast(dimension.schema[key].dataType) for key in keys)
    )
    num_buckets = _salt_buckets_per_key(facts, key_hash)
    salted_keys = [*keys, _SALT]
    salted_dim = dimension.withColumn(_SALT, explode(sequence(lit(0), num_buckets - 1)))
    salted_dim = repartition_for_explode(salted_dim, *salted_keys)
    return (
        facts.withColumn(_SALT, spark_partition_id() % num_buckets)
        .join(
            (unpack(salted_dim) if unpack else salted_dim).hint("merge"),
            salted_keys,
            how,
        )
        .drop(_SALT)
    )


def _salt_buckets_per_key(facts: DataFrame, key_hash: Column) -> Column:
    """Return each key's salt bucket count: a power of two scaled to its frequency, usually 1.

    Frequencies are estimated from a sample of the key columns, which affects task balance but
    never the result. Fewer than ``total_buckets`` keys can need more than one bucket.
    """
    total_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    sampled_keys = facts.select(key_hash.alias("key_hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    counts = sampled_keys.groupBy("key_hash").count()
    buckets_needed = try_divide(
        col("count") * total_buckets, counts.agg(F.sum("count")).scalar()
    )
    skewed_keys = (
        counts.withColumn("doublings", ceil(log2(buckets_needed)))
        .filter(col("doublings") > 0)
        .groupBy("doublings")
        .agg(collect_list("key_hash"))
    )
    tiers = (
        when(key_hash.isin(hashes), 2**n) for n, hashes in sorted(skewed_keys.collect())
    )
    return coalesce(*tiers, lit(1))

"""Curriculum-based mixing of sources to target weights, using only DataFrame functions.

Each source has a piecewise-linear schedule, defined by its weights at evenly spaced points in
training. The integral of the schedule determines the source's share of all words, and its
cumulative integral is the number of words required from the source so far (the demand). A source's
documents are queued in a seeded random order that repeats every epoch. Inverting the demand curve
at a document's queue offset gives the training progress at which it is scheduled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from folhinha.llm.frames import document_key, deduplicate_by_key
from folhinha.llm.words import WORD_PATTERN
from folhinha.plans.columns import compute_once
from folhinha.plans.joins import lookup_join
from folhinha.plans.lineage import materialize
from folhinha.plans.reducing import last_per_key


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``draws`` has one row for each time a row of ``documents`` is sampled."""

    documents: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, first_position)`` per document."""
        draw_stats = self.draws.groupBy("document").agg(
            F.sum("size").alias("taken"), F.min("position").alias("first_position")
        )
        return self.documents.join(draw_stats, "document", "left").select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "first_position",
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` in training order, range-sorted by ``position``.

        Adds or replaces ``epoch`` (zero-based, per source), ``progress`` (training progress from
        0 to 1) and ``position`` (the cumulative word demand across all sources at that point).
        """
        keyed = docs.select(
            _document_key_with_source().alias("document"), struct("*").alias("row")
        )
        row = col("row")
        for name in ("epoch", "progress", "position"):
            row = row.withField(name, col(name))
        stream = deduplicate_by_key(keyed, "document").join(self.draws, "document")
        stream = stream.select(row.alias("row")).select("row.*")
        return stream.orderBy("position", "doc_id", "epoch")


@dataclass(frozen=True)
class Curriculum:
    """Plans a data mix with a budget of ``scale`` times the corpus word count.

    Each source is limited to ``max_epochs`` epochs, and any shortfall is redistributed to the other
    sources by weight. Each source's queue is split into buckets of about ``stretch_rows``
    documents to spread large sources across tasks; bucketing does not affect the result.
    """

    max_epochs: int = 3
    scale: float = 1.0
    seed: int = 0
    stretch_rows: int = 256

    def plan(self, docs: DataFrame, schedules: DataFrame) -> MixPlan:
        """Plan a mix of ``(doc_id, source, text)`` from one ``(source, weights)`` row per source.

        All ``weights`` arrays must have the same length (at least 2) and no negative or null
        values. A document's size is its word count. Documents are sampled while they fit within
        their source's target, followed by the one that best fills the remainder. Each source
        therefore misses its target by at most half a document, and usually by a few words.

        A null source or id is treated as a regular value. Sources without a schedule and null or
        empty texts are never sampled. Rows are deduplicated by id, source and text. Other columns
        are ignored, and empty input produces empty output.
        """
        word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
        doc_sizes = docs.select(
            _document_key_with_source().alias("document"), word_count.alias("size")
        ).distinct()
        doc_sizes = materialize(
            doc_sizes.withColumn("origin", struct("document.source")), "sizes"
        )
        sources = materialize(
            self._targets(doc_sizes, _validate_schedules(schedules)), "mix-sources"
        )
        source_totals = sources.select("origin", "source_rows", "source_size", "target")
        documents = lookup_join(doc_sizes, source_totals, ["origin"], "inner")
        draws = _with_schedule_position(
            _select_draws(materialize(self._queued(documents), "mix-queue")), sources
        )
        return MixPlan(
            documents,
            materialize(draws.orderBy("position", "document", "epoch"), "draws"),
        )

    def _targets(self, doc_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
        """Compute each source's ``target`` and scale its schedule to ``rates`` integrating to it.

        Uses water-filling. Sources are sorted by how soon they reach capacity, and each yields a
        candidate level (words per unit of weight) assuming that only the preceding sources are
        exhausted. The highest candidate is the actual level.
        """
        sources = doc_sizes.groupBy("origin").agg(
            count("*").alias("source_rows"), F.sum("size").alias("source_size")
        )
        weight = col("weight")
        capacity = col("source_size") * self.max_epochs
        weighted = sources.join(schedules, "origin", "left").withColumn(
            "weight", zeroifnull(element_at(_cumulative_integral(col("weights")), -1))
        )
        capacity_window = Window.orderBy(
            try_divide(capacity, weight).asc_nulls_last(), "origin"
        )
        preceding_rows = capacity_window.rowsBetween(Window.unboundedPreceding, -1)
        all_rows = capacity_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        word_budget = F.sum("source_size").over(all_rows) * self.scale
        candidate_level = try_divide(
            word_budget - zeroifnull(F.sum(capacity).over(preceding_rows)),
            F.sum(weight).over(all_rows)
            - zeroifnull(F.sum(weight).over(preceding_rows)),
        )
        level = zeroifnull(F.max("proposal").over(all_rows))
        rates = transform("weights", lambda w: w * try_divide("target", weight))
        return (
            weighted.withColumn("proposal", when(weight > 0, candidate_level))
            .withColumn("target", least(capacity.cast("double"), weight * level))
            .select(
                "origin", "source_rows", "source_size", "target", rates.alias("rates")
            )
        )

    def _queued(self, documents: DataFrame) -> DataFrame:
        """Return one row per document and epoch, with its per-source word offset in ``before``.

        The cumulative sum is computed in two stages, within and across buckets. No window
        partition holds much more than the square root of a source's row count, or ``stretch_rows``.
        """
        row_count = col("source_rows")
        num_buckets = ceil(least(row_count / self.stretch_rows, sqrt(row_count)))
        queue = (
            documents.filter((col("size") > 0) & (col("target") > 0))
            .withColumn("lot", xxhash64(lit(self.seed), "document"))
            .withColumn("stretch", floor((col("lot") / 2.0**64 + 0.5) * num_buckets))
        )
        source_window = Window.partitionBy("origin").orderBy("stretch")
        bucket_offset = F.sum("words").over(source_window) - col("words")
        bucket_offsets = (
            queue.groupBy("origin", "stretch")
            .agg(F.sum("size").alias("words"))
            .select("origin", "stretch", bucket_offset.alias("start"))
        )
        bucket_window = Window.partitionBy("origin", "stretch").orderBy(
            "lot", "document", "size"
        )
        word_offset = col("start") + F.sum("size").over(bucket_window) - col("size")
        last_epoch = ceil(col("target") / col("source_size")).cast("int") - 1
        return (
            queue.join(bucket_offsets, ["origin", "stretch"])
            .withColumn("before", word_offset)
            .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
            .withColumn("before", col("epoch") * col("source_size") + col("before"))
            .select("document", "origin", "size", "epoch", "before", "target")
        )


def _select_draws(queue: DataFrame) -> DataFrame:
    """Select the queue rows to sample and add ``demand``, the word offset of each midpoint."""
    size = col("size")
    offset = col("before")
    remaining = col("target") - col("before")
    overflow = queue.filter(size > remaining).withColumnRenamed("before", "place")
    cutoffs = overflow.groupBy("origin").agg(F.min("place").alias("before"))
    candidates = lookup_join(
        overflow, materialize(cutoffs, "queue-heads"), ["origin"], "inner"
    )
    fit_order = [-F.abs(size - remaining), -col("place")]
    best_fits = last_per_key(
        candidates.filter(size < 2 * remaining), ["origin"], fit_order
    ).drop("place")
    selected = queue.filter(size <= remaining).unionByName(best_fits)
    return selected.withColumn("demand", offset + least(size, remaining) / 2)


def _document_key_with_source() -> Column:
    return document_key().withField("source", col("source"))


def _validate_schedules(schedules: DataFrame) -> DataFrame:
    """Return validated ``(origin, weights)``, with the source in a struct for null-safe joins."""
    weights = col("weights").cast("array<double>")
    keyed = schedules.select(struct("source").alias("origin"), weights.alias("weights"))
    keyed = materialize(keyed, "schedules")
    num_knots = array_size("weights")
    has_valid_weights = (num_knots >= 2) & forall(
        "weights", lambda w: (w >= 0) & (w < float("inf"))
    )
    all_valid = (
        bool_and(coalesce(has_valid_weights, lit(False)))
        & (F.min(num_knots) == F.max(num_knots))
        & (count_distinct("origin") == count("*"))
    )
    if keyed.agg(all_valid).first()[0] is False:
        raise ValueError(
            "each source needs one schedule, all of equally many weights of 0 or more"
        )
    return keyed


def _with_schedule_position(draws: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each draw's scheduled ``progress`` and the corresponding global word ``position``."""
    knots = sources.select(posexplode("rates").alias("knot", "rate"))
    # Sum as decimals so that row order cannot affect the result. Collects only one row per knot.
    knot_totals = (
        knots.groupBy("knot").agg(F.sum(col("rate").cast("decimal(28, 9)"))).collect()
    )
    total_rates = lit([float(rate) for _, rate in sorted(knot_totals)] or [0.0, 0.0])
    curves = sources.select(
        "origin", "rates", _cumulative_integral(col("rates")).alias("demands")
    )
    scheduled = compute_once(
        lookup_join(draws, curves, ["origin"], "inner"),
        progress=_invert_integral(col("demand"), col("rates"), col("demands")),
    )
    position = _integral_until(col("progress"), total_rates).alias("position")
    return scheduled.select("document", "size", "epoch", "progress", position)


def _cumulative_integral(rates: Column) -> Column:
    """Integrate a schedule up to each of its knots using the trapezoidal rule."""
    num_segments = F.size(rates) - 1

    def append_area(acc: Column, segment: Column) -> Column:
        area = (rates[segment] + rates[segment + 1]) / (2 * num_segments)
        return array_append(acc, element_at(acc, -1) + area)

    return aggregate(sequence(lit(0), num_segments - 1), array(lit(0.0)), append_area)


def _integral_until(progress: Column, rates: Column) -> Column:
    num_segments = F.size(rates) - 1
    segment = least(floor(progress * num_segments), num_segments - 1).cast("int")
    fraction = progress * num_segments - segment
    slope = rates[segment + 1] - rates[segment]
    return (
        _cumulative_integral(rates)[segment]
        + (rates[segment] + slope * fraction / 2) * fraction / num_segments
    )


def _invert_integral(demand: Column, rates: Column, knot_demands: Column) -> Column:
    """Invert ``_integral_until`` by solving the quadratic on the segment containing ``demand``."""
    num_segments = F.size(rates) - 1
    segment = (
        least(F.size(F.filter(knot_demands, lambda x: x < demand)), num_segments) - 1
    )
    residual = (demand - knot_demands[segment]) * num_segments
    start_rate = rates[segment]
    rate_at_demand = sqrt(
        greatest(
            start_rate * start_rate + 2 * (rates[segment + 1] - start_rate) * residual,
            lit(0.0),
        )
    )
    return (
        segment + least(try_divide(2 * residual, start_rate + rate_at_demand), lit(1.0))
    ) / num_segments

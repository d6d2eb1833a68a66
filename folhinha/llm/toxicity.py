"""Toxic passage detection using maximal-scoring segments of word scores.

Each word is scored by its log-odds of occurring in toxic versus clean documents under a Dirichlet
prior, falling back to the log-odds of its stem.

The Ruzzo-Tompa algorithm (1999) finds every maximal-scoring segment in linear time. In clean text
of n words, about K n exp(-lambda s) segments reach a score s (Karlin and Altschul, 1990), which
gives each segment an extreme-value p-value adjusted for text length. A document's evidence is the
total surprisal of its significant segments, which logistic calibration maps to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    col,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    size,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from folhinha.llm.frames import sample_labelled_docs, batch_texts, with_text_columns
from folhinha.llm.words import (
    normalized_token_spans,
    normalized_tokens,
    hash_shingles,
    hash_words,
)
from folhinha.plans.lineage import materialize

SIGNIFICANCE = 0.01

_NUM_FOLDS = 4
_SEGMENTS_SCHEMA = (
    "n_words INT, passages ARRAY<STRUCT<start: INT, end: INT, log_odds: DOUBLE>>"
)
_MIN_DRIFT = 1e-3

# A stem is a word's leading bytes. The suffix keeps stems from colliding with words in the counts.
_STEM_BYTES = 4
_STEM_SUFFIX = b"-"


@dataclass(frozen=True)
class TermSelection:
    """Feature selection settings for words and stems.

    Each term gets ``prior`` pseudo-counts, split in proportion to class size. Its log-odds must be
    at least ``min_z`` standard errors from zero and rank in the top ``max_terms`` by z-score. Their
    magnitude must also reach ``min_log_odds``, or a common word's small bias would accumulate.
    """

    prior: float = 4.0
    min_z: float = 3.0
    min_log_odds: float = 1.5
    max_terms: int = 100_000


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of the selected words and stems. All other words get the negative ``drift``."""

    words: dict[bytes, float]
    stems: dict[bytes, float]
    drift: float

    def scan(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Return the word count and the maximal-scoring segments, with code point offsets."""
        get_word = self.words.get
        get_stem = self.stems.get
        drift = self.drift
        scores = np.array(
            [
                get_word(w) or get_stem(w[:_STEM_BYTES], drift)
                for w in normalized_tokens(text)
            ]
        )
        segments = find_maximal_segments(scores)
        spans = normalized_token_spans(text) if segments else []
        return len(scores), [
            (spans[i][0], spans[j - 1][1], score) for i, j, score in segments
        ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null model: clean text has ``rate * exp(-decay * s)`` segments per word with score >= s."""

    rate: float
    decay: float

    def surprise(self, passage: Column) -> Column:
        """Return the passage's surprisal: its negative log p-value in clean text of ``n_words``."""
        log_expected = (
            log(self.rate * col("n_words")) - self.decay * passage["log_odds"]
        )
        gumbel = -log(-expm1(-exp(log_expected)))
        return when(log_expected < -30, -log_expected).otherwise(gumbel)

    def evidence(self) -> Column:
        """Return the total surprisal of a row's significant ``passages``, on a log scale.

        Falls back to the maximum surprisal if none is significant. Non-significant passages are
        not summed, because a long clean text has many of them.
        """
        surprisals = transform("passages", lambda passage: self.surprise(passage))
        significant = F.filter(
            surprisals, lambda surprisal: surprisal >= -math.log(SIGNIFICANCE)
        )
        total = aggregate(significant, lit(0.0), lambda acc, surprisal: acc + surprisal)
        return log1p(greatest(total, array_max(surprisals)))


@dataclass(frozen=True)
class ToxicityDetector:
    """A fitted detector. Its log-odds for a document are ``intercept + slope * evidence``."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 200_000,
        selection: TermSelection = TermSelection(),
    ) -> ToxicityDetector:
        """Fit a detector on at most ``max_rows`` documents, using ``labels`` ``(doc_id, label)``.

        Calibration is out-of-fold: each document is scored by a lexicon fitted without its fold.

        Exact and near duplicates count once, to avoid overfitting to their rare words. Null and
        conflicting labels are ignored. Without toxic examples, nothing is predicted as toxic.
        """
        sample = _drop_near_duplicates(
            docs, sample_labelled_docs(docs, labels, max_rows)
        )
        *fold_lexicons, lexicon = _fit_lexicons(sample, selection)
        segmented = _with_segments(sample, fold_lexicons).select(
            "label", "n_words", "passages"
        )
        segmented = materialize(segmented, "calibration")
        score_sum = aggregate(
            "passages.log_odds", lit(0.0), lambda acc, score: acc + score
        )
        metrics = (size("passages"), score_sum.cast("decimal(28, 6)"), col("n_words"))
        clean_totals = segmented.filter(col("label") == 0).agg(
            *(zeroifnull(F.sum(m)) for m in metrics)
        )
        num_segments, total_score, num_words = (
            float(total) + 1 for total in clean_totals.first()
        )
        null_model = ExtremeValueLaw(
            rate=num_segments / num_words, decay=num_segments / total_score
        )
        calibration = segmented.select(
            null_model.evidence().alias("evidence"), "label"
        ).toArrow()
        calibration = calibration.sort_by(
            [("evidence", "ascending"), ("label", "ascending")]
        )
        coefs = _fit_logistic_curve(
            calibration["evidence"].to_numpy(), calibration["label"].to_numpy()
        )
        return cls(lexicon, null_model, *coefs)

    def score(self, docs: DataFrame, significance: float = SIGNIFICANCE) -> DataFrame:
        """Add or replace ``n_words``, ``passages``, ``score`` and ``predicted`` (1 if >= 0.5).

        ``passages`` lists every segment whose ``p_value`` is at most ``significance``, with its
        ``start`` and ``end`` in code points. Only ``text`` is read, without truncation. Null and
        empty texts have no passages and get the lowest score. All rows are returned, including
        duplicates.
        """
        logit = self.intercept + self.slope * self.law.evidence()
        with_p_values = transform(
            "passages", lambda p: p.withField("p_value", exp(-self.law.surprise(p)))
        )
        return (
            _with_segments(docs, [self.lexicon])
            .withColumn("score", 1 / (1 + exp(-logit)))
            .withColumn("predicted", (col("score") >= 0.5).cast("int"))
            .withColumn(
                "passages",
                F.filter(with_p_values, lambda p: p["p_value"] <= significance),
            )
        )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, stop, sum)`` for each maximal-scoring segment, in order, in linear time."""
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    # Entries: start, stop, the prefix sum at each, and the index of the last with a smaller low.
    stack: list[tuple[int, int, float, float, int]] = []
    for pos in np.flatnonzero(scores > 0).tolist():
        start, low, high = pos, prefix_sums[pos], prefix_sums[pos + 1]
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= low:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= high:
                break
            start, _, low, _, next_lower_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = next_lower_idx
        stack.append((start, pos + 1, low, high, lower_idx))
    return [(start, stop, float(high - low)) for start, stop, low, high, _ in stack]


def _assign_fold(text: str, num_folds: int) -> int:
    return len(text) % num_folds


def _with_segments(docs: DataFrame, lexicon_by_fold: Sequence[Lexicon]) -> DataFrame:
    def scan_batch(texts: list[str]) -> dict[str, Sequence]:
        results = (
            lexicon_by_fold[_assign_fold(text, len(lexicon_by_fold))].scan(text)
            for text in texts
        )
        return dict(zip(("n_words", "passages"), zip(*results)))

    return with_text_columns(docs, scan_batch, _SEGMENTS_SCHEMA)


def _drop_near_duplicates(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Keep one document per label and shingle MinHash, which near duplicates usually share."""

    def compute_minhashes(texts: list[str]) -> dict[str, list[int]]:
        shingles = (
            hash_shingles(hash_words([*normalized_tokens(text), b"", b""]), 3)
            for text in texts
        )
        return {
            "family": [
                hashes.view(np.int64).min(initial=2**63 - 1) for hashes in shingles
            ]
        }

    deduped = with_text_columns(sample, compute_minhashes, "family BIGINT").groupBy(
        "family", "label"
    )
    deduped = materialize(
        deduped.agg(F.min("doc_id").alias("doc_id")).drop("family"), "examples"
    )
    return docs.select("doc_id", "text").join(broadcast(deduped), "doc_id")


def _extract_terms(text: str) -> list[bytes]:
    words = set(normalized_tokens(text))
    return [
        *words,
        *(stem + _STEM_SUFFIX for stem in {word[:_STEM_BYTES] for word in words}),
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies of each word and stem, by label and fold."""
    for batch in batches:
        for label in (0, 1):
            for texts in batch_texts(
                batch["text"].filter(batch["label"].to_numpy() == label)
            ):
                for fold in range(_NUM_FOLDS):
                    fold_texts = (
                        text for text in texts if _assign_fold(text, _NUM_FOLDS) == fold
                    )
                    terms = [
                        term for text in fold_texts for term in _extract_terms(text)
                    ]
                    words, counts = (
                        pa.array(terms, pa.binary()).value_counts().flatten()
                    )
                    keys = (np.full(len(words), key, np.int32) for key in (label, fold))
                    yield pa.record_batch(
                        [words, counts, *keys], ["word", "count", "label", "fold"]
                    )


def _fit_lexicons(sample: DataFrame, selection: TermSelection) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all folds."""
    splits = range(_NUM_FOLDS + 1)
    prior = selection.prior
    counts = sample.select("text", "label").mapInArrow(
        _count_words, "word BINARY, count BIGINT, label INT, fold INT"
    )
    label, fold = col("label"), col("fold")
    count_exprs = {
        f"{name}_{split}": when(
            (label == value) & (fold != split), col("count")
        ).otherwise(0)
        for value, name in enumerate(("clean", "toxic"))
        for split in splits
    }
    counts = counts.groupBy("word").agg(
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items())
    )
    counts = materialize(counts, "word-counts")
    totals = counts.agg(
        *((zeroifnull(F.sum(name)) + 1).alias(name) for name in count_exprs)
    ).first()

    def compute_term_stats(split: int) -> Column:
        toxic_col = f"toxic_{split}"
        clean_col = f"clean_{split}"
        p_toxic = totals[toxic_col] / (totals[toxic_col] + totals[clean_col])
        n_toxic = col(toxic_col) + prior * p_toxic
        n_clean = col(clean_col) + prior * (1 - p_toxic)
        log_odds = log(n_toxic / p_toxic) - log(n_clean / (1 - p_toxic))
        z = F.abs(log_odds) / sqrt(1 / n_toxic + 1 / n_clean)
        z = when(F.abs(log_odds) >= selection.min_log_odds, z).otherwise(0)
        excess_freq = (
            col(toxic_col) / totals[toxic_col] - col(clean_col) / totals[clean_col]
        )
        return struct(
            z.alias("z"), log_odds.alias("log_odds"), excess_freq.alias("excess")
        )

    top_terms = (
        counts.select("word", array(*map(compute_term_stats, splits)).alias("views"))
        .filter(array_max("views.z") >= selection.min_z)
        .orderBy(array_max("views.z").desc(), "word")
        .limit(selection.max_terms)
        .collect()
    )

    def build_lexicon(split: int) -> Lexicon:
        words, stems, excess_mass = {}, {}, 0.0
        for term, stats_by_split in top_terms:
            if (stats := stats_by_split[split]).z < selection.min_z:
                continue
            if term.endswith(_STEM_SUFFIX):
                stems[bytes(term).removesuffix(_STEM_SUFFIX)] = stats.log_odds
            else:
                words[bytes(term)] = stats.log_odds
                excess_mass += stats.excess
        # The probability mass that selected words gain in toxic text is lost by all other words.
        return Lexicon(words, stems, drift=-max(excess_mass, _MIN_DRIFT))

    return [build_lexicon(split) for split in splits]


def _fit_logistic_curve(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope, weakly regularized towards a score of 0.5 at p = 0.001."""
    prior_mean = 4.0 * np.array([-math.log1p(-math.log(0.001)), 1.0])
    design = np.column_stack([np.ones(len(labels)), evidence])
    weights, reg_param = np.zeros(2), 0.1
    for _ in range(50):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (labels - predicted) + reg_param * (prior_mean - weights)
        hessian = design.T * (
            predicted * (1 - predicted)
        ) @ design + reg_param * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max() / 2)
    return float(weights[0]), max(float(weights[1]), 0.0)

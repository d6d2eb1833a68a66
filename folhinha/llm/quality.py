"""Language-agnostic quality classifier using an additive model over document-level statistics.

Executors extract a small feature vector from each text. The model is fitted on a bounded sample and
consists of a few kilobytes of lookup tables, so scoring a corpus takes one scan and no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from folhinha.llm.additive import AdditiveModel, CyclicBoosting
from folhinha.llm.frames import sample_labelled_docs, with_text_columns
from folhinha.llm.words import hash_shingles, hash_words, whitespace_tokens

_SENTENCE_ENDS = ".!?"
_PROSE_MARKS = ".,;:'\"-()"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _PROSE_MARKS)


class TextStatistics(NamedTuple):
    """Model features for one text. Character lengths and ratios are measured in UTF-8 bytes."""

    words: float
    word_length: float
    line_length: float
    sentence_length: float
    distinct_words: float
    commonest_word: float
    doubled_words: float
    repeated_phrases: float
    repeated_lines: float
    finished_lines: float
    capitals: float
    digits: float
    prose_marks: float
    symbols: float
    white_space: float
    beyond_ascii: float
    byte_entropy: float


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier. ``model.tables`` is keyed by ``TextStatistics`` field indices."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 50_000,
        boosting: CyclicBoosting = CyclicBoosting(),
    ) -> QualityClassifier:
        """Train on at most ``max_rows`` documents, given ``labels`` as ``(doc_id, label)``.

        Null and conflicting labels are ignored, and duplicate ids count once. If there are no
        usable labels, every text scores 0.5.
        """
        features_df = with_text_columns(
            sample_labelled_docs(docs, labels, max_rows),
            lambda texts: {"features": _extract_features(texts).tolist()},
            "features ARRAY<DOUBLE>",
        )
        deduplicated = features_df.groupBy("doc_id", "label").agg(
            F.min("features").alias("features")
        )
        sample = deduplicated.toArrow().sort_by("doc_id")
        features = sample["features"].combine_chunks().flatten().to_numpy()
        features = features.reshape(-1, len(TextStatistics._fields))
        return cls(boosting.fit(features, sample["label"].to_numpy()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score`` (probability of label 1) and ``predicted`` (1 if score >= 0.5).

        Uses only ``text``, without truncation. Null text is scored as an empty string. All rows
        are returned, including duplicates.
        """
        scored = with_text_columns(
            docs,
            lambda texts: {"score": self.model.probability(_extract_features(texts))},
            "score DOUBLE",
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to rows with a predicted label of 1, leaving their columns unchanged."""
        scored = self.score(docs.select("text", struct("*").alias("row")))
        return scored.filter(col("predicted") == 1).select("row.*")


def compute_text_statistics(text: str) -> TextStatistics:
    """Compute the features of a text. All features are zero for an empty string."""
    byte_counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    num_bytes = max(byte_counts.sum(), 1)
    hashes = hash_words(whitespace_tokens(text))
    num_words = max(len(hashes), 1)
    _, word_counts = np.unique(hashes, return_counts=True)
    trigrams = np.sort(hash_shingles(hashes, 3))
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    num_lines = max(len(lines), 1)
    byte_probs = byte_counts[byte_counts > 0] / num_bytes

    def count_chars(characters: str) -> int:
        return byte_counts[np.frombuffer(characters.encode(), np.uint8)].sum()

    return TextStatistics(
        words=len(hashes),
        word_length=(byte_counts.sum() - count_chars(string.whitespace)) / num_words,
        line_length=len(hashes) / num_lines,
        sentence_length=len(hashes) / max(count_chars(_SENTENCE_ENDS), 1),
        distinct_words=len(word_counts) / num_words,
        commonest_word=word_counts.max(initial=0) / num_words,
        doubled_words=np.count_nonzero(hashes[1:] == hashes[:-1]) / num_words,
        repeated_phrases=np.count_nonzero(trigrams[1:] == trigrams[:-1]) / num_words,
        repeated_lines=(len(lines) - len(set(lines))) / num_lines,
        finished_lines=sum(line[-1] in _SENTENCE_ENDS for line in lines) / num_lines,
        capitals=count_chars(string.ascii_uppercase)
        / max(count_chars(string.ascii_letters), 1),
        digits=count_chars(string.digits) / num_bytes,
        prose_marks=count_chars(_PROSE_MARKS) / num_bytes,
        symbols=count_chars(_SYMBOLS) / num_bytes,
        white_space=count_chars(string.whitespace) / num_bytes,
        beyond_ascii=byte_counts[128:].sum() / num_bytes,
        byte_entropy=-(byte_probs * np.log2(byte_probs)).sum(),
    )


def _extract_features(texts: Sequence[str]) -> np.ndarray:
    return np.array([compute_text_statistics(text) for text in texts], float)

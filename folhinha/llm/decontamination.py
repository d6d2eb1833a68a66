"""Detect benchmark items in documents, including copies with case changes or minor edits.

Item-sized and excerpt-sized windows slide over each document one word at a time. A multi-index
lookup returns the items and excerpts whose SimHash is within a Hamming radius of the window's, and
these candidates are verified with exact weighted shingle similarity. The benchmark is processed in
batches of bounded size. Each batch scans the corpus once, and no text is shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    collect_set,
    count,
    explode,
    flatten,
    isnull,
    lit,
    log1p,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from folhinha.llm.frames import document_key, join_narrow, with_text_columns
from folhinha.llm.hamming_index import (
    HammingIndex,
    RollingSimHash,
    fingerprint,
    fingerprints,
)
from folhinha.llm.words import normalized_tokens, hash_shingles, hash_words
from folhinha.plans.lineage import materialize

_MATCHES_SCHEMA = (
    "matches ARRAY<STRUCT<item_id: BIGINT, similarity: DOUBLE, first_word: INT>>"
)
_WINDOWS_PER_BATCH = 1 << 14
_WINDOWS_PER_SEARCH = 1 << 8


@dataclass(frozen=True)
class Decontaminator:
    """Detects and removes documents that contain benchmark items.

    A window matches an item if their SimHashes differ by at most ``max_bits`` and their similarity
    is at least ``min_similarity``. Case and punctuation are ignored. Similarity is the weighted
    Jaccard index over shingles of ``shingle_words`` words, between a full item and a document
    window of the same length. Shingles common to many items are down-weighted, so shared templates
    contribute little.

    Items whose sizes are within ``size_tolerance`` of each other share a window size, and are
    indexed by their first and last window of that size. With 0, every size has its own windows.

    Every span of ``excerpt_words`` words in a longer item, including spans that cross lines, is
    matched the same way against windows of its own length. Spans with an average shingle weight
    below ``min_similarity`` are skipped, since they are mostly boilerplate or repetition.

    Each batch is limited to roughly ``batch_items`` items and ``batch_shingles`` shingles.
    """

    shingle_words: int = 2
    max_bits: int = 14
    min_similarity: float = 0.5
    size_tolerance: float = 0.1
    batch_items: int = 1000
    batch_shingles: int = 500_000
    excerpt_words: int = 13

    def report(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``(doc_id, contaminated, similarity, matches)`` for every document.

        ``items`` must have ``item_id`` and ``text``. ``matches`` holds the best window for each
        matched item, with ties broken by earliest position. Full-item matches take precedence over
        excerpt matches. ``similarity`` is the highest match similarity, or 0 if nothing matches.

        Documents and items that are null or shorter than a shingle never match. A document shorter
        than an item or excerpt is compared in full. Rows are deduplicated by id and text, and null
        ids are treated like any other id. Other columns are ignored. If ``items`` is empty, all
        documents are reported as clean.
        """
        return self._matches(docs, items).select(
            "document.doc_id",
            (F.size("matches") > 0).alias("contaminated"),
            zeroifnull(array_max("matches.similarity")).alias("similarity"),
            "matches",
        )

    def remove(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Drop the rows of ``docs`` that ``report`` flags, leaving the columns unchanged."""
        contaminated = self._matches(docs, items, clean_too=False)
        contaminated = materialize(
            contaminated.select("document", lit(True).alias("leaks")), "leaks"
        )
        keyed = docs.select(document_key().alias("document"), struct("*").alias("row"))
        return (
            join_narrow(keyed, contaminated, ["document"])
            .filter(isnull("leaks"))
            .select("row.*")
        )

    def shingles(self, text: str) -> np.ndarray:
        """Return the shingle hashes of ``text``, in order."""
        return hash_shingles(hash_words(normalized_tokens(text)), self.shingle_words)

    def window_size(self, num_shingles: int) -> int:
        """Round ``num_shingles`` down to a window size in a fixed geometric sequence."""
        size = 1
        while (
            next_size := math.floor(size * (1 + self.size_tolerance)) + 1
        ) <= num_shingles:
            size = next_size
        return size

    def _matches(
        self, docs: DataFrame, items: DataFrame, clean_too: bool = True
    ) -> DataFrame:
        results = []
        for batch in self._batches(items):
            matches = with_text_columns(
                docs.select("doc_id", "text"), batch.match, _MATCHES_SCHEMA
            )
            matches = matches.filter(lit(clean_too) | (F.size("matches") > 0))
            matches = matches.select(document_key().alias("document"), "matches")
            results.append(materialize(matches, "leaks"))
        merged = sort_array(flatten(collect_set("matches"))).alias("matches")
        return (
            reduce(lambda acc, df: acc.union(df), results)
            .groupBy("document")
            .agg(merged)
        )

    def _batches(self, items: DataFrame) -> Iterator[_ItemBatch]:
        """Yield indexed item batches. Shingle weights are computed over the whole benchmark."""
        shingled = with_text_columns(
            items.select(col("item_id").cast("long"), "text").distinct(),
            lambda texts: {
                "shingles": [self.shingles(text).view(np.int64) for text in texts]
            },
            "shingles ARRAY<BIGINT>",
        )
        shingled = materialize(
            shingled.drop("text").filter(F.size("shingles") > 0), "items"
        )
        num_items, num_shingles = shingled.agg(
            count("*"), zeroifnull(F.sum(F.size("shingles")))
        ).first()
        num_batches = max(
            math.ceil(num_items / self.batch_items),
            math.ceil(num_shingles / self.batch_shingles),
            1,
        )
        shingle_col = explode(array_distinct("shingles")).alias("shingle")
        shingle_counts = shingled.select(shingle_col).groupBy("shingle").count()
        idf_weights = shingle_counts.filter(col("count") > 1).select(
            "shingle", log1p(num_items / col("count")) / math.log1p(max(num_items, 1))
        )
        batch_col = pmod(xxhash64("item_id", "shingles"), lit(num_batches))
        for batch_id in range(num_batches):
            batch_items = shingled.filter(batch_col == batch_id)
            weights = idf_weights.join(
                batch_items.select(shingle_col), "shingle", "left_semi"
            )
            yield _ItemBatch(self, batch_items.collect(), dict(weights.collect()))


class _ItemBatch:
    """A batch of items, indexed per window size. Shingles not in ``weights`` have weight 1."""

    def __init__(
        self, settings: Decontaminator, items: list, weights: dict[int, float]
    ) -> None:
        self._settings, self._weights = settings, weights
        self._ids = [item_id for item_id, _ in items]
        self._shingles = [np.array(shingles, np.int64) for _, shingles in items]
        windows_by_size = defaultdict(list)
        for item, shingles in enumerate(self._shingles):
            size = settings.window_size(len(shingles))
            windows_by_size[size] += [
                (item, offset) for offset in {0, len(shingles) - size}
            ]
        self._indexes = {}
        for size, locations in windows_by_size.items():
            simhashes = np.array(
                [
                    fingerprint(self._shingles[i][pos : pos + size])
                    for i, pos in locations
                ]
            )
            self._indexes[size] = (
                HammingIndex(simhashes, settings.max_bits),
                locations,
            )
        self._excerpts = _ExcerptIndex(settings, self._shingles, weights)

    def match(self, texts: list[str]) -> dict[str, list]:
        """Return ``(item_id, similarity, first_word)`` for the items found in each text."""
        shingles = [self._settings.shingles(text).view(np.int64) for text in texts]
        candidates = {*self._inner_windows(shingles), *self._short(shingles)}
        full_matches = self._best(
            shingles, ((*hit, 0, None) for hit in sorted(candidates))
        )
        excerpts = (
            hit
            for hit in self._excerpts.search(shingles)
            if hit[:2] not in full_matches
        )
        matches: list[list[tuple]] = [[] for _ in texts]
        for (doc, _), match in (full_matches | self._best(shingles, excerpts)).items():
            matches[doc].append(match)
        return {"matches": matches}

    def _best(
        self, shingles: list[np.ndarray], candidates: Iterator[tuple]
    ) -> dict[tuple, tuple]:
        """Pick the best match per document and item from ``(doc, item, start, offset, end)``."""
        best: dict[tuple, tuple] = {}
        for doc, item, start, offset, end in candidates:
            target = self._shingles[item][offset:end]
            start = max(min(start, len(shingles[doc]) - len(target)), 0)
            similarity = self._similarity(
                target, shingles[doc][start : start + len(target)]
            )
            is_better = (doc, item) not in best or similarity > best[doc, item][1]
            if is_better and similarity >= self._settings.min_similarity:
                best[doc, item] = (self._ids[item], similarity, start)
        return best

    def _inner_windows(
        self, shingles: list[np.ndarray]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(doc, item, start)`` candidates in one pass over the concatenated documents."""
        stream = np.concatenate(shingles)
        max_window = max(self._indexes, default=1)
        doc_starts = np.cumsum([0, *map(len, shingles)])
        step = max(_WINDOWS_PER_BATCH, max_window)
        for chunk_start in range(0, len(stream), step):
            hasher = RollingSimHash(
                stream[chunk_start : chunk_start + step + max_window - 1], max_window
            )
            for size, (index, locations) in self._indexes.items():
                for window, entry in index.search(hasher.sliding(size)[:step]):
                    doc = (
                        int(doc_starts.searchsorted(chunk_start + window, "right")) - 1
                    )
                    if chunk_start + window + size <= doc_starts[doc + 1]:
                        item, offset = locations[entry]
                        yield doc, item, chunk_start + window - int(
                            doc_starts[doc]
                        ) - offset

    def _short(self, shingles: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """Yield candidates for documents shorter than a window, using their full-text SimHash."""
        max_window = max(self._indexes, default=0)
        short_docs = [
            doc for doc, hashes in enumerate(shingles) if 0 < len(hashes) < max_window
        ]
        simhashes = np.array(
            [fingerprint(shingles[doc]) for doc in short_docs], np.uint64
        )
        for size, (index, locations) in self._indexes.items():
            for query, entry in index.search(simhashes):
                if len(shingles[short_docs[query]]) < size:
                    yield short_docs[query], locations[entry][0], 0

    def _similarity(self, item: np.ndarray, window: np.ndarray) -> float:
        item_set = set(item.tolist())
        window_set = set(window.tolist())
        if item_set.isdisjoint(window_set):
            return 0.0
        intersection_weight, union_weight = (
            math.fsum(self._weights.get(shingle, 1.0) for shingle in shingles)
            for shingles in (item_set & window_set, item_set | window_set)
        )
        return intersection_weight / union_weight


class _ExcerptIndex:
    """SimHash index over the excerpts of a batch of items.

    There is one excerpt per word, so the index uses a compact layout that is expensive to search.
    Windows are prefiltered and only looked up if they share enough shingle weight with the items.
    """

    def __init__(
        self,
        settings: Decontaminator,
        items: list[np.ndarray],
        weights: dict[int, float],
    ) -> None:
        self._size = size = max(settings.excerpt_words - settings.shingle_words + 1, 1)
        # Quantize weights to multiples of 1/255, rounding up. Colliding shingles keep the maximum,
        # so a sum over slots never underestimates the true weight.
        self._slots = np.zeros(32 << sum(map(len, items)).bit_length(), np.uint8)
        simhashes = []
        locations = []
        min_weight = float(size)
        for item, shingles in enumerate(items):
            if len(shingles) <= size:
                continue
            weighted = [
                (shingle, weights.get(shingle, 1.0)) for shingle in shingles.tolist()
            ]
            quantized = np.array(
                [math.ceil(255 * weight) for _, weight in weighted], np.uint8
            )
            np.maximum.at(self._slots, shingles & (len(self._slots) - 1), quantized)
            for offset, simhash in enumerate(
                RollingSimHash(shingles, size).sliding(size)
            ):
                weight = math.fsum(dict(weighted[offset : offset + size]).values())
                if weight >= settings.min_similarity * size:
                    simhashes.append(simhash)
                    locations.append((item, offset))
                    min_weight = min(min_weight, weight)
        self._index = HammingIndex(
            np.array(simhashes, np.uint64), settings.max_bits, compact=True
        )
        self._places = np.array(locations, np.int32)
        self._needed = math.floor(255 * min_weight * settings.min_similarity)

    def search(
        self, shingles: list[np.ndarray]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(doc, item, start, offset, end)`` candidates, ordered by document and start."""
        windows = self._windows(shingles)
        while len(self._places) and (
            batch := list(islice(windows, _WINDOWS_PER_SEARCH))
        ):
            simhashes = fingerprints(
                [shingles[doc][pos : pos + self._size] for doc, pos in batch]
            )
            for window, entry in sorted(self._index.search(simhashes)):
                (doc, start), (item, offset) = (
                    batch[window],
                    self._places[entry].tolist(),
                )
                yield doc, item, start, offset, offset + self._size

    def _windows(self, shingles: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        for doc, hashes in enumerate(shingles):
            if size := min(self._size, len(hashes)):
                quantized = self._slots.take(hashes & (len(self._slots) - 1))
                prefix_sums = np.cumulative_sum(
                    quantized, dtype=np.int64, include_initial=True
                )
                starts = np.flatnonzero(
                    prefix_sums[size:] - prefix_sums[:-size] >= self._needed
                )
                yield from ((doc, start) for start in starts.tolist())

"""Text scoring with a hierarchical Pitman-Yor language model of the corpus (Teh, 2006).

Each context word has a Chinese restaurant process over the words that follow it. All contexts share
one parent restaurant, whose base distribution is uniform over the vocabulary plus one unknown word.
Seating arrangements are Gibbs-sampled in several chains, and a token's probability is the mean of
the chains' predictions.

The model is never pruned or collected on one machine. Tokens are shuffled once, to the shard of
their context, and every later step reuses that shuffle. Each step resamples every shard's
restaurants with the parent counts fixed, then aggregates the new table counts and resamples the
parent. Words and bigrams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif

from folhinha.llm.blocks import BLOCK_SCHEMA, deserialize_blocks, serialize_blocks
from folhinha.llm.franchise import Blocks, Franchise, Shard
from folhinha.llm.seating import PitmanYor
from folhinha.llm.words import hash_pairs, hash_words, whitespace_tokens
from folhinha.plans.lineage import materialize

# Words never contain a space. The end token is also the context of a text's first word.
_END_TOKEN = b" "
_NULL_ID = -(2**63)
_MIN_SHARDS = 32
_PROBES_PER_SHARD = 512
_HOT_PROBE_THRESHOLD = _PROBES_PER_SHARD // 8
_SUM_DTYPES = {
    "n_tokens": np.int64,
    "n_known": np.int64,
    "base_score": float,
    "score": float,
}
_RESULT_SCHEMA = """
    doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE,
    score DOUBLE"""


@dataclass(frozen=True)
class PitmanYorScorer:
    """Runs ``chains`` Gibbs chains for ``steps`` steps of ``sweeps`` sweeps each.

    A shard holds about ``shard_tokens`` tokens, which bounds per-task memory. Results depend
    on ``seed`` and these settings, not on the cluster or on how the input is partitioned.
    """

    contexts: PitmanYor = PitmanYor(discount=0.8, strength=10.0)
    parent: PitmanYor = PitmanYor(discount=0.7, strength=10.0)
    chains: int = 4
    steps: int = 3
    sweeps: int = 3
    seed: int = 0
    shard_tokens: int = 2_000_000

    def score(self, docs: DataFrame, is_training: Column) -> DataFrame:
        """Train on the ``(doc_id, text)`` rows where ``is_training`` is true and score all rows.

        Each text is tokenized into ASCII-lowercased words plus one end token. The result has one
        row per integer ``doc_id`` with ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens``, ``score`` (the log10 probability), ``perplexity`` and ``base_score``
        (a unigram baseline with add-one smoothing).

        A null text is treated as empty and yields only the end token. Rows that share an id,
        including null, form one document, and duplicate rows count each time. Without training
        rows every score is 0. Other columns are used only to evaluate ``is_training``. Empty input
        returns an empty result.
        """
        rows = docs.select(
            coalesce(col("doc_id").cast("long"), lit(_NULL_ID)).alias("doc_id"),
            coalesce("text", lit("")).alias("text"),
            coalesce(is_training, lit(False)).alias("training"),
        )
        model = self._lay_out(rows)

        def group_by_shard(blocks: DataFrame) -> GroupedData:
            return blocks.repartition(model.shards, "shard").groupBy("shard")

        def route_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tokens in _token_arrays(batches, self.shard_tokens):
                yield from serialize_blocks(model.route(*tokens)).to_batches()

        sharded_tokens = group_by_shard(rows.mapInArrow(route_tokens, BLOCK_SCHEMA))

        def map_shards(
            messages: DataFrame, shard_fn: Callable[[Shard], Blocks]
        ) -> GroupedData:
            def process_shard(tokens: pa.Table, received: pa.Table) -> pa.Table:
                if not len(tokens):
                    return serialize_blocks([])
                shard_id = tokens["shard"][0].as_py()
                return serialize_blocks(
                    shard_fn(
                        Shard(
                            model,
                            shard_id,
                            deserialize_blocks(tokens),
                            deserialize_blocks(received),
                        )
                    )
                )

            return group_by_shard(
                sharded_tokens.cogroup(group_by_shard(messages)).applyInArrow(
                    process_shard, BLOCK_SCHEMA
                )
            )

        def resample_shards(step: int, messages: DataFrame) -> GroupedData:
            return map_shards(messages, lambda shard: shard.reseat(step))

        # Avoid an Arrow table here: Spark would detect that it is empty and drop its partitioning.
        initial_reports = resample_shards(
            0, docs.sparkSession.createDataFrame([], BLOCK_SCHEMA)
        )

        def aggregate_reports(step: int, reports: GroupedData) -> DataFrame:
            def aggregate_shard(current: pa.Table, initial: pa.Table) -> pa.Table:
                shard_id = current["shard"][0].as_py()
                return serialize_blocks(
                    model.tally(
                        shard_id,
                        step,
                        deserialize_blocks(current),
                        deserialize_blocks(initial),
                    )
                )

            return reports.cogroup(initial_reports).applyInArrow(
                aggregate_shard, BLOCK_SCHEMA
            )

        messages = aggregate_reports(0, initial_reports)
        for step in range(1, self.steps):
            messages = aggregate_reports(step, resample_shards(step, messages))
        scores = map_shards(messages, Shard.score).applyInArrow(
            _sum_partial_scores, _RESULT_SCHEMA
        )
        return scores.withColumns(
            {
                "doc_id": nullif("doc_id", lit(_NULL_ID)),
                "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
            }
        )

    def _lay_out(self, rows: DataFrame) -> Franchise:
        """Choose the shard count and detect hot keys from an evenly spaced sample of all tokens.

        A key is hot if it fills an eighth of a shard, so there are at most eight per shard.
        """
        stride = max(self.shard_tokens // _PROBES_PER_SHARD, 1)

        def sample_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = []
                for doc_id, tokens in zip(
                    batch["doc_id"].to_pylist(), _tokenize(batch)
                ):
                    offset = (
                        xxhash.xxh3_64_intdigest(f"{doc_id} {len(tokens)}".encode())
                        % stride
                    )
                    for position in range(offset, len(tokens), stride):
                        pairs += tokens[position - 1], tokens[position]
                context, word = hash_words(pairs).reshape(-1, 2).T.copy()
                keys = context.view(np.int64), hash_pairs(context, word).view(np.int64)
                yield pa.record_batch(list(keys), ["context", "pair"])

        samples = materialize(
            rows.mapInArrow(sample_bigrams, "context BIGINT, pair BIGINT"),
            "token-probes",
        )

        def find_hot_keys(key_col: str) -> np.ndarray:
            hot_keys = (
                samples.groupBy(key_col)
                .count()
                .filter(col("count") >= _HOT_PROBE_THRESHOLD)
            )
            return np.sort(hot_keys.toArrow()[key_col].to_numpy().view(np.uint64))

        num_shards = max(math.ceil(samples.count() / _PROBES_PER_SHARD), _MIN_SHARDS)
        sampler_args = self.contexts, self.parent, self.chains, self.sweeps, self.seed
        return Franchise(
            *sampler_args, num_shards, find_hot_keys("context"), find_hot_keys("pair")
        )


def _tokenize(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    return ([*whitespace_tokens(text.as_py()), _END_TOKEN] for text in batch["text"])


def _token_arrays(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[tuple]:
    """Yield ``Franchise.route`` arguments for whole texts, about ``chunk_size`` tokens at a time."""

    def flush_buffer(buffer: list[tuple]) -> tuple:
        hashes, doc_ids, is_training = zip(*buffer)
        buffer.clear()
        return np.concatenate(hashes), *map(
            np.array, ([*map(len, hashes)], doc_ids, is_training)
        )

    buffer, token_count = [], 0
    for batch in batches:
        hashes = map(hash_words, _tokenize(batch))
        for doc in zip(
            hashes, batch["doc_id"].to_pylist(), batch["training"].to_pylist()
        ):
            buffer.append(doc)
            token_count += len(doc[0])
            if token_count >= chunk_size:
                token_count = 0
                yield flush_buffer(buffer)
    if buffer:
        yield flush_buffer(buffer)


def _sum_partial_scores(rows: pa.Table) -> pa.Table:
    """Sum each document's per-shard partial scores in a deterministic order."""
    blocks = sorted(deserialize_blocks(rows), key=lambda block: block["sender"])
    doc_ids, doc_idx = np.unique(
        np.concatenate([block["ids"] for block in blocks]), return_inverse=True
    )
    sums = {
        name: np.bincount(
            doc_idx, np.concatenate([block[name] for block in blocks])
        ).astype(dtype)
        for name, dtype in _SUM_DTYPES.items()
    }
    train_tokens = np.full(len(doc_ids), blocks[0]["train_tokens"])
    return pa.table({"doc_id": doc_ids, "train_tokens": train_tokens, **sums})

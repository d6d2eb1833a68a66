"""Executor-side steps of a sharded two-level Chinese restaurant franchise.

Each shard holds the tokens and restaurants for a subset of contexts. Counts that span shards are
aggregated: each shard reports its customer and table counts per key, and the key's owner shard
sends back the sums. This applies to the parent restaurant's dishes and to the few hot restaurants
and dishes that are too large for one shard. Count matrices have one column of customer counts,
followed by one column of table counts per chain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from folhinha.llm.blocks import group_indices_by_shard, downcast_counts
from folhinha.llm.seating import PitmanYor
from folhinha.llm.words import hash_pairs

Blocks = Iterator[tuple[int, dict]]


@dataclass(frozen=True)
class Franchise:
    """Model parameters and sharding layout."""

    contexts: PitmanYor
    parent: PitmanYor
    chains: int
    sweeps: int
    seed: int
    shards: int
    busy_contexts: np.ndarray
    busy_pairs: np.ndarray

    def route(
        self,
        words: np.ndarray,
        lengths: np.ndarray,
        doc_ids: np.ndarray,
        is_training: np.ndarray,
    ) -> Blocks:
        """Route document tokens to their shards. Each document must end with the end token.

        Tokens are partitioned by context, or by word for hot contexts. Tokens of a hot context-word
        pair are partitioned by document, and only their count is sent to the pair's owner shard.
        """
        contexts = np.roll(words, 1)
        doc_idx = np.repeat(np.arange(len(doc_ids), dtype=np.int32), lengths)
        train_mask = is_training[doc_idx]
        owner = (
            np.where(_isin_sorted(contexts, self.busy_contexts), words, contexts)
            % self.shards
        )
        hot_idx = np.flatnonzero(
            _isin_sorted(hash_pairs(contexts, words), self.busy_pairs)
        )
        hot_train_idx = hot_idx[train_mask[hot_idx]]
        keys = hash_pairs(contexts[hot_train_idx], words[hot_train_idx])
        _, first_idx, counts = np.unique(keys, return_index=True, return_counts=True)
        for shard, pair_idx in group_indices_by_shard(
            owner[hot_train_idx[first_idx]], self.shards
        ):
            idx = hot_train_idx[first_idx[pair_idx]]
            yield shard, {
                **_dictionary_encode(contexts[idx], words[idx]),
                "counts": counts[pair_idx],
            }
        train_mask[hot_idx] = False
        owner[hot_idx] = self.owner_of(doc_ids[doc_idx[hot_idx]])

        for shard, idx in group_indices_by_shard(owner, self.shards):
            token_counts = np.bincount(doc_idx[idx], minlength=len(doc_ids))
            docs = {
                "ids": doc_ids[token_counts > 0],
                "lengths": downcast_counts(token_counts[token_counts > 0]),
            }
            yield shard, {
                **_dictionary_encode(contexts[idx], words[idx]),
                "counts": train_mask[idx],
                **docs,
            }

    def owner_of(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the shard that aggregates each document's score."""
        return hash_pairs(doc_ids.view(np.uint64), np.uint64(0)) % self.shards

    def tally(
        self, owner: int, step: int, blocks: list[dict], initial_blocks: list[dict]
    ) -> Blocks:
        """Aggregate the counts for one owner's keys, resample its parent tables, and send the sums.

        The parent's customers are the context-level tables. Each owner holds a random subset of
        the dishes, so it estimates the other owners' table counts from its own while resampling.
        The totals it sends are exact. The shard's own seating state passes through unchanged. Keys
        do not change between steps, so only the first step's ``initial_blocks`` include them.
        """
        yield from ((owner, block) for block in blocks if "seating" in block)
        initial_reports = {
            block["sender"]: block for block in initial_blocks if "sender" in block
        }
        reports = [
            initial_reports[block["sender"]] | block
            for block in blocks
            if "sender" in block
        ]
        if not reports:
            return
        keys, key_idx = np.unique(_concat_blocks(reports, "keys"), return_inverse=True)
        sums = np.zeros((len(keys), 1 + 2 * self.chains), np.int64)
        for column, counts in enumerate(_concat_blocks(reports, "tallies").T):
            sums[:, column] = np.bincount(key_idx, counts)
        dishes = np.flatnonzero(
            np.bincount(key_idx, _concat_blocks(reports, "is_word")) * sums[:, 0]
        )
        rng = np.random.default_rng([self.seed, step, owner, 1])
        base_probs = np.full(len(dishes), 1 / (len(dishes) * self.shards + 1))
        for chain in range(self.chains):
            customers = sums[dishes, 1 + chain]
            tables = np.ones(len(dishes), np.int64)
            for _ in range(self.sweeps):
                remote_tables = tables.sum(keepdims=True) * (self.shards - 1)
                restaurant_idx = np.zeros_like(tables)
                tables = self.parent.reseat(
                    rng, customers, tables, restaurant_idx, base_probs, remote_tables, 1
                )
            sums[dishes, 1 + self.chains + chain] = tables
        totals = {
            "owner": owner,
            "vocabulary": len(dishes),
            "totals": sums[dishes].sum(axis=0),
        }
        report_rows = np.split(
            key_idx, np.cumsum([len(report["keys"]) for report in reports])
        )
        rows_by_sender = {
            report["sender"]: rows for report, rows in zip(reports, report_rows)
        }
        for shard in range(self.shards):
            yield shard, {
                **totals,
                "sums": downcast_counts(sums[rows_by_sender.get(shard, [])]),
            }


class Shard:
    """One shard's restaurants, rebuilt from its tokens and the latest aggregated counts."""

    def __init__(
        self, model: Franchise, shard_id: int, tokens: list[dict], inbox: list[dict]
    ) -> None:
        self.model, self.number = model, shard_id
        tokens.sort(key=lambda block: "ids" not in block)
        contexts = _dictionary_decode(tokens, "contexts")
        words = _dictionary_decode(tokens, "words")
        pairs, self.dish_of_token = _factorize(hash_pairs(contexts, words))
        representative_idx = np.empty(len(pairs), np.int32)
        representative_idx[self.dish_of_token] = np.arange(len(words), dtype=np.int32)
        restaurants, self.restaurant = _factorize(contexts[representative_idx])
        words, self.word = _factorize(words[representative_idx])
        self.tokens = tokens
        self.restaurants = len(restaurants)
        self.words = len(words)
        self.customers = np.bincount(
            self.dish_of_token, _concat_blocks(tokens, "counts")
        ).astype(np.int64)

        self.busy_restaurants = np.flatnonzero(
            _isin_sorted(restaurants, model.busy_contexts)
        )
        self.busy_dishes = np.flatnonzero(_isin_sorted(pairs, model.busy_pairs))
        shared_keys = (
            words,
            ~restaurants[self.busy_restaurants],
            pairs[self.busy_dishes],
        )
        self.keys = np.concatenate(shared_keys)
        self.answers = {block["owner"]: block for block in inbox if "owner" in block}
        self.seating = next(
            (block["seating"] for block in inbox if "seating" in block), None
        )
        self.sums = np.zeros((len(self.keys), 1 + 2 * model.chains), np.int64)
        if self.answers:
            for owner, idx in group_indices_by_shard(
                self.keys % model.shards, model.shards
            ):
                self.sums[idx] = self.answers[owner]["sums"]

    def reseat(self, step: int) -> Blocks:
        """Resample every chain using the latest parent counts, and yield the updated counts."""
        model = self.model
        rng = np.random.default_rng([self.model.seed, step, self.number])
        local_counts = [self._own_share(self.customers)]
        seating = []
        for chain in range(model.chains):
            tables = self._tables(chain)
            if self.answers:
                parent_probs = self._parent(chain)
                remote_tables = self._totals(tables, 1 + chain)[
                    1
                ] - self._per_restaurant(tables)
            else:
                parent_probs = np.bincount(self.word, tables) / max(tables.sum(), 1)
                remote_tables = np.zeros(self.restaurants)
            dish_state = (
                self.customers,
                tables,
                self.restaurant,
                parent_probs[self.word],
            )
            tables = model.contexts.reseat(
                rng, *dish_state, remote_tables, model.sweeps
            )
            local_counts.append(self._own_share(tables))
            seating.append(downcast_counts(tables[self.customers > 1]))
        yield self.number, {"seating": seating}
        local_counts = np.column_stack(local_counts)
        for owner, idx in group_indices_by_shard(
            self.keys % model.shards, model.shards
        ):
            key_fields = (
                {} if step else {"keys": self.keys[idx], "is_word": idx < self.words}
            )
            yield owner, {
                **key_fields,
                "tallies": downcast_counts(local_counts[idx]),
                "sender": self.number,
            }

    def score(self) -> Blocks:
        """Yield per-document partial sums of tokens, known tokens, base score and score."""
        model = self.model
        customers, total_customers = self._totals(self.customers, 0)
        total_customers = total_customers[self.restaurant]
        prob_sum = np.zeros(len(customers))
        for chain in range(model.chains):
            tables, total_tables = self._totals(self._tables(chain), 1 + chain)
            restaurant_totals = total_customers, total_tables[self.restaurant]
            parent_probs = self._parent(chain)[self.word]
            prob_sum += model.contexts.predict(
                (customers, tables), restaurant_totals, parent_probs
            )
        counts = self.sums[self.word, 0]
        train_tokens = self._overall("totals")[0]
        unigram_probs = (counts + 1) / (train_tokens + self._overall("vocabulary") + 1)
        metrics = (
            counts >= 0,
            counts > 0,
            np.log10(unigram_probs),
            np.log10(prob_sum / model.chains),
        )

        doc_blocks = [block for block in self.tokens if "ids" in block]
        if not doc_blocks:
            return
        doc_ids, doc_idx = _factorize(_concat_blocks(doc_blocks, "ids"))
        doc_idx = np.repeat(doc_idx, _concat_blocks(doc_blocks, "lengths"))
        partial_sums = [
            np.bincount(doc_idx, metric[self.dish_of_token[: len(doc_idx)]])
            for metric in metrics
        ]
        for owner, idx in group_indices_by_shard(model.owner_of(doc_ids), model.shards):
            yield owner, {
                "ids": doc_ids[idx],
                "n_tokens": downcast_counts(partial_sums[0][idx]),
                "n_known": downcast_counts(partial_sums[1][idx]),
                "base_score": partial_sums[2][idx],
                "score": partial_sums[3][idx].astype(np.float32),
                "train_tokens": int(train_tokens),
                "sender": self.number,
            }

    def _tables(self, chain: int) -> np.ndarray:
        """Return a chain's table count per dish, initially one for each dish with customers."""
        tables = np.minimum(self.customers, 1)
        if self.seating is not None:
            tables[self.customers > 1] = self.seating[chain]
        return tables

    def _parent(self, chain: int) -> np.ndarray:
        """Return the parent probability of each local word. Unknown words share one OOV entry."""
        columns = [1 + chain, 1 + self.model.chains + chain]
        dish_counts = self.sums[: self.words, columns].T
        totals = self._overall("totals")[columns]
        return self.model.parent.predict(
            dish_counts, totals, 1 / (self._overall("vocabulary") + 1)
        )

    def _overall(self, name: str) -> np.ndarray:
        return sum(response[name] for response in self.answers.values())

    def _per_restaurant(self, counts: np.ndarray) -> np.ndarray:
        return np.bincount(self.restaurant, counts)

    def _own_share(self, counts: np.ndarray) -> np.ndarray:
        """Aggregate per-dish counts into this shard's partial sum for each of ``keys``."""
        hot_counts = (
            self._per_restaurant(counts)[self.busy_restaurants],
            counts[self.busy_dishes],
        )
        return np.concatenate([np.bincount(self.word, counts), *hot_counts]).astype(
            np.int64
        )

    def _totals(self, counts: np.ndarray, column: int) -> tuple[np.ndarray, np.ndarray]:
        """Return counts per dish and per restaurant, using cross-shard totals for hot keys."""
        per_dish = counts.copy()
        per_restaurant = self._per_restaurant(counts)
        global_counts = np.split(
            self.sums[self.words :, column], [len(self.busy_restaurants)]
        )
        per_restaurant[self.busy_restaurants], per_dish[self.busy_dishes] = (
            global_counts
        )
        return per_dish, per_restaurant


def _dictionary_encode(
    contexts: np.ndarray, words: np.ndarray
) -> dict[str, np.ndarray]:
    """Encode both hash columns as their distinct values plus a compact code per token."""
    block = {}
    for name, hashes in (("contexts", contexts), ("words", words)):
        block[name], codes = _factorize(hashes)
        block[f"{name}_codes"] = downcast_counts(codes)
    return block


def _dictionary_decode(blocks: list[dict], name: str) -> np.ndarray:
    return np.concatenate(
        [block.pop(name)[block.pop(f"{name}_codes")] for block in blocks]
    )


def _concat_blocks(blocks: list[dict], name: str) -> np.ndarray:
    return np.concatenate([block[name] for block in blocks])


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    uniques, codes = np.unique(keys, return_inverse=True)
    return uniques, codes.astype(np.int32)


def _isin_sorted(keys: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(keys), bool)
    return sorted_values.take(sorted_values.searchsorted(keys), mode="clip") == keys

"""URL filtering by explicit rules, falling back to naive Bayes over segmented words.

Names such as ``bestcasinodeals`` are split into their most likely words by Viterbi under a unigram
model. The vocabulary, rules and classifier weights stay in DataFrames, so none has a size limit.
Each distinct name is segmented once, and each distinct host and path pair is classified once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    log,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    startswith,
    struct,
    substring,
    substring_index,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from folhinha.plans.joins import lookup_join
from folhinha.plans.lineage import materialize

# A name is a run of letters. Runs over the DNS label length limit are split into several names.
_NAME_PATTERN = r"[\p{L}\p{M}]{1,63}"
_URL_KEY_COLUMNS = ["host", "path"]


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``(word, count)`` for the lowercased runs of letters in the ``text`` column."""
    return (
        docs.select(explode(_extract_names(col("text"))).alias("word"))
        .groupBy("word")
        .count()
    )


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return ``(name, words)`` for distinct names, using the most likely split by ``word_counts``.

    A join finds the vocabulary words in each name, and Viterbi picks the best path through them.
    """
    vocab = word_counts.groupBy("word").agg(F.sum("count").alias("count"))
    vocab = materialize(vocab.filter(col("count") > 0), "vocabulary")
    total = vocab.agg(zeroifnull(F.sum("count")) + 1).first()[0]
    start = col("start")
    stop = col("stop")
    length = F.length("name")
    substrings = (
        names.select("name", explode(sequence(lit(0), length - 1)).alias("start"))
        .withColumn("stop", explode(sequence(start + 1, length)))
        .withColumn("word", substring("name", start + 1, stop - start))
    )
    edge = struct(start, stop, log(col("count") / total).alias("log_p"))
    matches = lookup_join(substrings, vocab, ["word"], "inner")
    lattices = matches.groupBy("name").agg(collect_list(edge).alias("edges"))

    @arrow_udf("ARRAY<STRING>")
    def split(texts: pa.Array, edges: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), (lattice.as_py() or [] for lattice in edges))
        return pa.array([viterbi(*row, total) for row in rows], pa.list_(pa.string()))

    names_with_edges = names.select("name").join(lattices, "name", "left")
    return names_with_edges.select("name", split("name", "edges").alias("words"))


def viterbi(name: str, edges: Sequence[dict], total: int) -> list[str]:
    """Return the most likely segmentation of ``name``.

    ``edges`` holds the ``start``, ``stop`` and ``log_p`` of its vocabulary words. An
    out-of-vocabulary word has probability ``1 / (total + 1)``, divided by ten for each letter.
    """
    log_probs = {(edge["start"], edge["stop"]): edge["log_p"] for edge in edges}
    best = [(0.0, 0)]
    for stop in range(1, len(name) + 1):
        oov_scores = (
            -math.log(total + 1) - (stop - start) * math.log(10)
            for start in range(stop)
        )
        best.append(
            max(
                (best[i][0] + log_probs.get((i, stop), oov), i)
                for i, oov in enumerate(oov_scores)
            )
        )
    words, stop = [], len(name)
    while stop:
        words.append(name[best[stop][1] : stop])
        stop = best[stop][1]
    return words[::-1]


@dataclass(frozen=True)
class UrlFilter:
    """Classifies URLs by ``rules``, falling back to a model trained on ``examples``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains by
    path prefix. The longest rule wins; ties go to the longer host, and then to ``block``.
    ``examples`` has ``url`` and a boolean ``blocked``. ``word_counts`` has the schema returned by
    ``count_words``. Rules and examples containing nulls are ignored, and duplicates count once.
    """

    rules: DataFrame
    examples: DataFrame
    word_counts: DataFrame
    smoothing: float = 1.0

    def verdicts(self, pages: DataFrame) -> DataFrame:
        """Return ``(page_id, host, path, rule, verdict, log_odds, host_words)`` for every row.

        The classifier predicts block when ``log_odds`` is above 0. A null URL or one without
        ``://`` has an empty host and path, and is classified by the class prior alone.
        Without examples the classifier allows everything. Only ``page_id`` and ``url`` are read.
        Duplicate rows and null ids are preserved, and empty input gives empty output.
        """
        url_cols = extract_host(col("url")).alias("host"), extract_path(
            col("url")
        ).alias("path")
        parsed = pages.select("page_id", *url_cols)
        examples = (
            self.examples.select("url", "blocked").dropna().select(*url_cols, "blocked")
        )
        # A URL can be very long and explodes to one row per word, so use its hash as the join key.
        key = xxhash64(*_URL_KEY_COLUMNS)
        urls = materialize(
            examples.unionByName(parsed.drop("page_id"), allowMissingColumns=True)
            .groupBy(*_URL_KEY_COLUMNS)
            .agg(bool_or("blocked").alias("blocked"))
            .withColumn("key", key),
            "addresses",
        )
        scored = self._classified(urls).join(self._ruled(urls), "key", "left")
        prediction = when(col("log_odds") > 0, "block").otherwise("allow")
        scored = scored.withColumn("verdict", coalesce("verdict", prediction))
        return lookup_join(
            parsed.withColumn("key", key), materialize(scored, "urls"), ["key"]
        ).select(
            "page_id", *_URL_KEY_COLUMNS, "rule", "verdict", "log_odds", "host_words"
        )

    def _ruled(self, urls: DataFrame) -> DataFrame:
        """Return the highest-priority ``rule`` and its ``verdict`` for each URL with a match."""
        rules = self.rules.select("host", "path", "verdict").dropna().distinct()
        rules = materialize(rules.toDF("domain", "prefix", "verdict"), "url-rules")
        max_depth = rules.agg(F.max(size(F.split("domain", r"\.")))).first()[0] or 1
        suffixes = (substring_index("host", ".", -n) for n in range(1, max_depth + 1))
        domains = urls.withColumn("domain", explode(array_distinct(array(*suffixes))))
        rule = concat("domain", "prefix").alias("rule")
        priority = struct(F.length(rule), F.length("domain"), "verdict", rule)
        return (
            lookup_join(domains, rules, ["domain"], "inner")
            .filter(startswith("path", "prefix"))
            .groupBy("key")
            .agg(F.max(priority).alias("winner"))
            .select("key", "winner.rule", "winner.verdict")
        )

    def _classified(self, urls: DataFrame) -> DataFrame:
        """Return each URL's multinomial naive Bayes ``log_odds`` and its ``host_words``."""
        exploded_parts = posexplode(array(*_URL_KEY_COLUMNS)).alias("part", "text")
        exploded_names = posexplode_outer(_extract_names(col("text"))).alias(
            "place", "name"
        )
        names = urls.select("*", exploded_parts).select(
            "key", "blocked", "part", exploded_names
        )
        splits = segment_names(
            names.select("name").dropna().distinct(), self.word_counts
        )
        tokens = lookup_join(names, materialize(splits, "splits"), ["name"]).select(
            "key",
            "blocked",
            "part",
            "place",
            posexplode_outer("words").alias("at", "word"),
        )
        tokens = materialize(tokens, "url-words")
        prior = log((count_if("blocked") + 1) / (count_if(~col("blocked")) + 1))
        host_token = when(col("part") == 0, struct("place", "at", "word"))
        # Sum as decimal so the result does not depend on row order.
        evidence = zeroifnull(F.sum(col("weight").cast("decimal(18, 9)"))).cast(
            "double"
        )
        return (
            lookup_join(tokens, self._weights(tokens), ["word"])
            .groupBy("key")
            .agg(
                (urls.agg(prior).first()[0] + evidence).alias("log_odds"),
                array_compact(sort_array(collect_list(host_token))["word"]).alias(
                    "host_words"
                ),
            )
        )

    def _weights(self, tokens: DataFrame) -> DataFrame:
        """Compute the log-likelihood ratio of each word in the training examples."""
        counts = (
            tokens.dropna(subset=["word", "blocked"])
            .groupBy("word")
            .agg(
                count_if("blocked").alias("bad"),
                count_if(~col("blocked")).alias("good"),
            )
        )
        counts = materialize(counts, "url-word-counts")
        n_blocked = col("bad") + self.smoothing
        n_allowed = col("good") + self.smoothing
        imbalance = counts.agg(
            zeroifnull(log(F.sum(n_blocked) / F.sum(n_allowed)))
        ).first()[0]
        return counts.select(
            "word", (log(n_blocked / n_allowed) - imbalance).alias("weight")
        )


def _extract_names(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_NAME_PATTERN), 0)

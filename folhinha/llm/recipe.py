"""Default configuration for the predefined corpus jobs: folds, schedules and URL lists."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    split,
    struct,
)

from folhinha.llm.url_filter import UrlFilter, count_words, extract_host


class Fold(NamedTuple):
    """A holdout split of the documents where ``crc32(str(doc_id)) % modulus == remainder``."""

    modulus: int
    remainder: int

    def held_out(self) -> Column:
        """Return a boolean column indicating whether ``doc_id`` is in the fold."""
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return (checksum % self.modulus == self.remainder).alias("held_out")

    def training_labels(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Return ``(doc_id, label)`` for the documents outside the fold."""
        return labels.filter(~self.held_out()).select(
            "doc_id", col(label_col).alias("label")
        )


QUALITY_FOLD = Fold(3, 1)
TOXICITY_FOLD = Fold(5, 0)
LANGUAGE_MODEL_FOLD = Fold(7, 2)

# Weights at the start, middle and end of training, averaging 5, 2 and 1. High-weight sources
# dominate early, and low-weight sources get a larger share towards the end.
SCHEDULES = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.25, 0.75, 2.25))

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Keywords that indicate gambling, adult, drug, spam and advertising sites.
BLOCKLIST_WORDS = """
    bet bets betting casino gambling jackpot poker slots
    adult escort porn xxx
    pills viagra
    clickbait spam warez
    ads adserver tracker
""".split()


def assign_source_schedules(docs: DataFrame) -> DataFrame:
    """Assign ``SCHEDULES`` round-robin to the sources, sorted by code point with nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = array(*(lit(list(schedule)) for schedule in SCHEDULES))[
        rank % len(SCHEDULES)
    ]
    return docs.select("source").distinct().withColumn("weights", weights)


def build_url_filter(pages: DataFrame) -> UrlFilter:
    """Build a filter from ``URL_RULES`` and unlabelled ``(url, html)`` crawl data.

    Hosts containing one of ``BLOCKLIST_WORDS`` as a separate token are labelled as blocked, and
    all others as allowed. The classifier generalises from these examples to co-occurring words
    and to hostnames made of concatenated words. The vocabulary comes from the page text, the
    blocklist and the parts of hyphenated hosts.
    """
    spark = pages.sparkSession
    host = extract_host(col("url"))
    is_blocklisted = arrays_overlap(split(host, "[^a-z]+"), lit(BLOCKLIST_WORDS))
    hyphenated_parts = regexp_extract_all(
        host, lit("(?<![a-z])[a-z]++(?=-)|(?<=-)[a-z]++"), 0
    )
    text = concat_ws(" ", regexp_replace("html", "<[^<>]*>", " "), hyphenated_parts)
    one_row = spark.range(1, numPartitions=1)
    texts = pages.select(text.alias("text")).union(
        one_row.select(lit(" ".join(BLOCKLIST_WORDS)))
    )
    rules = one_row.select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    examples = pages.select("url", is_blocklisted.alias("blocked"))
    return UrlFilter(
        rules.toDF("host", "path", "verdict"), examples, count_words(texts)
    )

"""Predefined corpus jobs. Each takes a Spark session and a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, lpad

from folhinha.llm import recipe
from folhinha.llm.decontamination import Decontaminator
from folhinha.llm.embedding_dedup import EmbeddingDedup
from folhinha.llm.language_model import PitmanYorScorer
from folhinha.llm.line_dedup import LineDedup
from folhinha.llm.mixing import Curriculum
from folhinha.llm.quality import QualityClassifier
from folhinha.llm.simhash_dedup import SimHashDedup
from folhinha.llm.tables import read_table
from folhinha.llm.toxicity import ToxicityDetector


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier trained on a two-thirds split."""
    docs = read_table(spark, folder, "documents")
    fold = recipe.QUALITY_FOLD
    labels = fold.training_labels(read_table(spark, folder, "labels"), "quality")
    scored = QualityClassifier.fit(docs, labels).score(docs)
    return scored.select("doc_id", fold.held_out(), "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and find toxic passages, training on a four-fifths split."""
    docs = read_table(spark, folder, "documents")
    fold = recipe.TOXICITY_FOLD
    labels = fold.training_labels(read_table(spark, folder, "labels"), "toxic")
    scored = ToxicityDetector.fit(docs, labels).score(docs)
    return scored.select("doc_id", fold.held_out(), "score", "predicted", "passages")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's probability and perplexity, training on a six-sevenths split."""
    held_out = recipe.LANGUAGE_MODEL_FOLD.held_out()
    scores = PitmanYorScorer().score(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out, *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    docs = read_table(spark, folder, "documents")
    items = read_table(spark, folder, "benchmark")
    return Decontaminator().report(docs, items)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each crawled page as allowed or blocked based on its URL."""
    pages = read_table(spark, folder, "pages")
    return recipe.build_url_filter(pages).verdicts(pages)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = SimHashDedup().groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate group within its label and whether it is retained."""
    return EmbeddingDedup().groups(read_table(spark, folder, "embeddings"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return LineDedup().report(read_table(spark, folder, "documents"))


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the default curriculum samples from each document."""
    docs = read_table(spark, folder, "documents")
    return Curriculum().plan(docs, recipe.assign_source_schedules(docs)).usage()

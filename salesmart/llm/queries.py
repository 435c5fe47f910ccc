"""The corpus operators applied to the tables of one folder.

Each function takes ``(spark, root)`` and reads whole tables.  Results are
digests -- counts, hashes, positions -- that are easy to store and compare;
the operators' own modules return texts, tokens and spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (centroid_clusters, fingerprint_groups, importance_resampling, mixing, near_duplicates,
                           neighbour_graph, page_templates, perplexity_rules, personal_data, sentencepiece_codec, text_quality)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3, 1, 2, ... takes from each document."""
    found = mixing.mixed_copies(_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of each document, and hashes of its ids and of the text decoded from them."""
    found = sentencepiece_codec.encode_texts(_table(spark, root, "documents"), decode=True)
    return found.select(F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def join_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and its number of links."""
    found = near_duplicates.near_duplicates(_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links")


def _told(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    number = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("id").alias("doc_id"), *map(number, personal_data.KINDS),
                        F.sha2(_told("certain"), 256).alias("base_sha256"), _told("spans").alias("spans"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts of each document, and whether rules and perplexity let it pass."""
    found = perplexity_rules.apply_quality_rules(_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), *perplexity_rules.COUNTS, "base_failed", "kept", "perplexity")


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept back from learning, to measure the classifier on."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learned from the labels that are not held out."""
    labels = _table(spark, root, "labels").where(~held_out("doc_id"))
    found = text_quality.quality_scores(_table(spark, root, "documents"), labels)
    return found.select(F.col("id").alias("doc_id"), F.coalesce(held_out("id"), F.lit(False)).alias("held_out"),
                        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    found = page_templates.extract_main_text(_table(spark, root, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, root, "embeddings")
    found = neighbour_graph.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0").select("vec_id"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def draw_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Which quarter of the documents is drawn for using words as the benchmark's texts do."""
    found = importance_resampling.draw_like(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def group_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document, and the component of near fingerprints that it belongs to."""
    found = fingerprint_groups.fingerprint_groups(_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The centroid each embedding belongs to after five rounds, and how tight the clusters are."""
    found = centroid_clusters.cluster_vectors(_table(spark, root, "embeddings"))
    name = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        name.alias("centroid_sha256"))

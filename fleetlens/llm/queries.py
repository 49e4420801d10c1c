"""Each corpus operator applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    source_divergence,
    substring_dedup,
    toxicity,
    warc,
    whitening,
)
from fleetlens.llm.tables import read

SHARDS = 8


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 8 shards of near equal bytes, copies of a text together."""
    placed = sharding.shard_by_bytes(read(spark, folder, "documents"), SHARDS)
    columns = ["doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"]
    return placed.select(*columns, F.lit(None).cast("int").alias("grown_shard"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = read(spark, folder, "documents")
    return quality_rules.judge(docs, quality_rules.trusted_ratios(docs, read(spark, folder, "labels")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces in training sequences of 1024 tokens."""
    return packing.with_checksums(packing.pack(read(spark, folder, "documents")))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a model of the labels outside the held-out third."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality_classifier.fit(docs, labels.where(~held_out))
    scored = quality_classifier.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and its group of near duplicates."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of the toxicity categories for every document and the verdict ``is_toxic``."""
    docs = read(spark, folder, "documents")
    chain = toxicity.fit(docs, read(spark, folder, "labels"))
    return toxicity.score(docs, chain).withColumn("is_toxic", F.col("toxic") >= 0.5)


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its lines repeat elsewhere and which documents keep them."""
    return line_dedup.summary(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is read back from the WARC archives it was written to."""
    read_back = warc.archived(read(spark, folder, "pages"))
    return read_back.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once strings of 200 bytes that repeat are removed."""
    return substring_dedup.with_digests(substring_dedup.without_repeats(read(spark, folder, "documents")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def source_divergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other, and the words that tell them apart."""
    return source_divergence.divergence(read(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    found = exact_dedup.duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the 32 leading components, a row for each."""
    vectors = whitening.whole_vectors(read(spark, folder, "embeddings"))
    model = whitening.fit(vectors)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    values = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return values.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.element_at(explained, F.col("i") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )

"""The operators of this package applied to whole tables of a folder."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm import decontaminate, language, licenses, lines, manifest, mixing, nearest, quality, samples, search, simhash, tokens, toxicity
from wattframe.session import configure, reliable_checkpoint, scratch_path, ship_package


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the folder, with the session set up for this package."""
    configure(spark)
    # Texts can be long: hand them to Python in small batches.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
    ship_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def marks(labels: DataFrame, label: str) -> DataFrame:
    """The label of each document that has one; where it has several, the largest."""
    return labels.groupBy("doc_id").agg(F.max(label).alias("label")).where("label is not null")


def with_texts(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Texts of a bounded sample of labelled documents; the sample is sent to where the texts are."""
    return docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id")


def toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = 2_000) -> toxicity.ToxicityModel:
    """A model learnt from about ``per_class`` toxic and as many ordinary documents."""
    known = marks(labels, "toxic")
    sizes = samples.class_sizes(known, "label")
    sample = samples.draw_labels(known, "doc_id", "label", per_class, each_class=True)
    return toxicity.fit(with_texts(docs, sample), key="doc_id", prior=sizes.get(True, 0) / max(1, sum(sizes.values())),
                        max_per_class=2 * per_class)


def quality_model(docs: DataFrame, labels: DataFrame, most: int = 24_000) -> quality.QualityModel:
    """A model learnt from about ``most`` labelled documents."""
    sample = samples.draw_labels(marks(labels, "quality"), "doc_id", "label", most)
    return quality.fit(with_texts(docs, sample), key="doc_id", max_documents=2 * most)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = toxicity_model(docs, labels.where(~held_out(F.col("doc_id"), 4, 2)))
    return docs.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"),
                       toxicity.score(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return licenses.license_summary(licenses.scan_licenses(docs))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    mixed = mixing.mix(read(spark, root, "documents"), ["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source", "copies")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = quality_model(docs, labels.where(~held_out(F.col("doc_id"), 3, 1)))
    return docs.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"),
                       quality.score(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read(spark, root, "documents")).select(
        "doc_id", "fingerprint", "component_id")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document already holds."""
    return lines.drop_repeated_lines(read(spark, root, "documents"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under the suffix tree and under word counts."""
    docs = read(spark, root, "documents")
    out = held_out(F.col("doc_id"), 7, 2)
    counts = reliable_checkpoint(language.count_corpus(docs.where(~out)))
    scored = language.score_texts(docs, counts, language.grow_tree(counts), ["doc_id"])
    return scored.select("doc_id", out.alias("held_out"), *scored.columns[1:])


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.leaked_items(read(spark, root, "documents"), read(spark, root, "benchmark"), ["doc_id"]).drop("row_key")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest_vectors(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Proof of every document in the dataset's manifest, and whether it catches changed texts.

    For the trial, the documents whose id has a checksum divisible by five are
    presented with their capitals A-Z made small, all others as they are.
    """
    docs = read(spark, root, "documents")
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    digest = manifest.record_digest(*before, F.col("text"))
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    presented = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, manifest.record_digest(*before, small))
    proofs = manifest.build(docs, digest, scratch_path(spark, "manifest"), "source", "doc_id", presented=presented).proofs()
    return proofs.select(
        "row.doc_id", "leaf", "subroot", "root", manifest.siblings_digest(F.col("steps")).alias("proof_sha256"),
        manifest.folded_root(F.coalesce("row.presented", "leaf"), F.col("steps")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search.best_documents(read(spark, root, "documents"), read(spark, root, "benchmark"), 50)


def token_counts(spark: SparkSession, root: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read(spark, root, "documents")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       tokens.token_count(docs, tokenizer).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)

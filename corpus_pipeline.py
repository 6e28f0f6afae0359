"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept.  ``run`` writes every
stage's result to the shared folder and reads it again, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm import decontaminate, lines, mixing, quality, simhash
from wattframe.llm.queries import quality_model, read
from wattframe.session import scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, with a score of at least one half."""
    model = quality_model(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality.score(docs, model) >= 0.5).select(*COLUMNS)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those of which nothing is left go."""
    read(spark, sf_dir, "documents")
    rest = lines.drop_repeated_lines(docs)
    return (rest.where((F.col("removed_lines") == 0) | (F.col("text").rlike(r"\S")))
            .withColumn("n_chars", F.when(F.col("removed_lines") == 0, F.col("n_chars")).otherwise(F.length("text").cast("long")))
            .select(*COLUMNS))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits or fewer."""
    read(spark, sf_dir, "documents")
    return simhash.one_of_each_group(docs, words_per_shingle=3, distance=2).select(*COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, read(spark, sf_dir, "benchmark")).select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often each is to be read."""
    read(spark, sf_dir, "documents")
    taken = mixing.mix(docs, ["doc_id"]).where("copies > 0").select(F.col("mix_key").alias("taken_key"), "copies").distinct()
    return (docs.join(taken, mixing.mix_key(["doc_id"]) == F.col("taken_key"))
            .select(*COLUMNS, "copies"))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeats),
    ("SimHash near-dedup", one_of_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, stage.__name__)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

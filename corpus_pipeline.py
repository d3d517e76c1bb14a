"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data folder) and returns the documents it
keeps; the last returns packed pieces.  Between stages the documents are
written as Parquet and read again.  The stages set the session's Arrow batches
to a size that suits long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm.decontamination import drop_contaminated
from cohortkit.llm.near_duplicates import drop_near_duplicates
from cohortkit.llm.packing import pack_documents, tokenizer_path
from cohortkit.llm.repeats import cut_repeats
from cohortkit.llm.toxicity import drop_toxic
from cohortkit.session import new_run_dir
from cohortkit.sources.tables import read_table

# A passage is worth removing when it repeats from so many bytes on, or with
# more than fifty words, which can be shorter.
REPEAT_BYTES, REPEAT_WORDS = 240, 51
# Rows that Spark hands to Python at once.  Its usual 10,000 documents take tens
# of MB on both sides, for every running task.
BATCH_ROWS = 512


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    _small_batches(spark)
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    _small_batches(spark)
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    _small_batches(spark)
    return cut_repeats(docs, REPEAT_BYTES, REPEAT_WORDS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    _small_batches(spark)
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    _small_batches(spark)
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From raw documents to token ids: the corpus pipeline and its stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; it is written as
Parquet and read again as the next one's documents, so a lost executor never sets the
job back by more than a stage. Stages keep the columns of documents, the last returns
the ids. Stages that send texts to Python workers limit how many rows the session sends
at a time, since their plans run after they return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatloom.functions.scratch import scratch_path
from hatloom.llm import byte_bpe, languages, near_duplicates, phrase_index, pseudonyms
from hatloom.llm.words import limit_batches


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, or of letters that make no language."""
    limit_batches(spark)
    return languages.keep_identified(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return phrase_index.without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def no_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal data."""
    limit_batches(spark)
    changed = pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts: doc_id, n_tokens, ids."""
    limit_batches(spark)
    return byte_bpe.encode_documents(docs, byte_bpe.ranks_file())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", no_benchmark),
    ("personal data", no_personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)

"""Document numbers that are kept, so that later runs go on where earlier ones ended.

Under the store's folder lie ``counters`` (the highest number reserved per series prefix),
``numbers`` (what each document got) and ``rejects`` (documents of the last run whose series
could not be resolved). Runs only add to the first two, and reserve numbers before they give
them out: a run that fails in between leaves a gap, but no number is given twice. One run
may write at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatloom.functions.scratch import materialize
from hatloom.operators.numbering import number_documents, unresolved_documents
from hatloom.sources.tables import read_or_empty

COUNTER_SCHEMA = "prefix string, current bigint"
NUMBER_SCHEMA = (
    "doctype string, name string, naming_series string, prefix string, number bigint, new_name string, renamed boolean"
)


def read_numbers(spark: SparkSession, store: str) -> DataFrame:
    return read_or_empty(spark, f"{store}/numbers", NUMBER_SCHEMA)


def reserve_numbers(documents: DataFrame, companies: DataFrame, store: str) -> DataFrame:
    """Number the documents that have no number in ``store`` yet; return all numbers in it.

    ``documents`` and ``companies`` as for ``number_documents``.
    """
    spark = documents.sparkSession
    fresh = documents.join(read_numbers(spark, store), ["doctype", "name"], "left_anti")
    last = read_or_empty(spark, f"{store}/counters", COUNTER_SCHEMA).groupBy("prefix").agg(F.max("current").alias("current"))
    numbered = materialize(number_documents(fresh, companies, last))
    numbered.groupBy("prefix").agg(F.max("number").alias("current")).write.mode("append").parquet(f"{store}/counters")
    numbered.write.mode("append").parquet(f"{store}/numbers")
    unresolved_documents(fresh, companies).write.mode("overwrite").parquet(f"{store}/rejects")
    return read_numbers(spark, store)

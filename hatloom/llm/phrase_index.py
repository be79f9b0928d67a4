"""Benchmark passages in training documents, through a distributed positional index.

The index posts where terms of the benchmark occur in the documents: term, document,
position. A phrase of ten words is looked up by its rarest terms only: their postings,
moved back by each term's place in the phrase, meet where the phrase may start. What
meets exactly is compared with the document's words, so matches are exact; what meets
within a slop is a proximity match. All of it is DataFrame work inside the JVM. Postings
are made from the texts whenever they are needed and not stored, which saves their disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hatloom.functions.scratch import materialize

WINDOW = 10  # words of a phrase
RAREST = 2  # terms of a phrase that are looked up
BROADCAST_ROWS = 1_000_000  # a side with more rows than this is joined by a shuffle
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text: runs of a-z (A-Z folded), digits and characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _SEPARATORS), "")


def _small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it has few enough rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def sought(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Each distinct text of the items: item (a digest of its words), its words w, and ids,
    those of all items with these words as strings, null included. Items without words are
    left out."""
    rows = items.select(F.struct(F.col(id_col).cast("string").alias("id")).alias("id"), words(F.col(text_col)).alias("w"))
    texts = rows.where(F.size("w") > 0).groupBy("w").agg(F.collect_set("id").alias("ids"))  # a set of bare ids has no null
    return texts.select(F.sha2(F.array_join("w", " "), 256).alias("item"), "w", F.col("ids.id").alias("ids"))


def _starts(w: Column) -> Column:
    """Where the phrases of an item start: its runs of ``WINDOW`` words, or the whole of a shorter one."""
    return F.sequence(F.lit(0), F.greatest(F.size(w) - WINDOW, F.lit(0)))


def postings(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each of ``terms`` (term) occurs: doc, pos, term."""
    placed = docs.select(F.col(id_col).alias("doc"), F.posexplode(words(F.col(text_col))).alias("pos", "term"))
    return placed.join(_small(terms), "term")


def candidates(docs: DataFrame, items: DataFrame, slop: int = 0, **columns: str) -> DataFrame:
    """Where items may stand, in part at least: doc, item, shift (its first word's place,
    below 0 if only a later part can be there).

    Some phrase's rarest terms are at their places, or up to ``slop`` words off them.
    """
    terms = items.select("item", F.size("w").alias("size"), F.posexplode("w").alias("place", "term"))
    frequency = postings(docs, terms.select("term").distinct(), **columns).groupBy("term").agg(F.count("*").alias("n"))
    terms = terms.join(frequency, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    phrase = F.explode(F.sequence(F.greatest(F.col("place") - WINDOW + 1, F.lit(0)),
                                  F.least("place", F.greatest(F.col("size") - WINDOW, F.lit(0)))))
    rank = F.row_number().over(Window.partitionBy("item", "start").orderBy("n", "term", "place"))
    rare = terms.withColumn("start", phrase).withColumn("rank", rank).where(F.col("rank") <= RAREST)
    rare = materialize(rare.select("item", "size", "place", "term").distinct())
    met = postings(docs, rare.select("term").distinct(), **columns).join(_small(rare), "term")
    met = met.select("doc", "item", "size", "place", (F.col("pos") - F.col("place")).alias("shift"))
    near = F.floor(F.col("shift") / slop) if slop else F.col("shift")
    met = met.withColumn("near", F.explode(F.array(near, near + 1)) if slop else near)
    return (met.groupBy("doc", "item", "size", "near").agg(F.min("place").alias("a"), F.max("place").alias("b"), F.min("shift").alias("shift"))
            .where((F.col("a") < F.col("b")) | (F.col("size") == 1)).select("doc", "item", "shift"))


def proximity_matches(docs: DataFrame, items: DataFrame, slop: int = 5, **columns: str) -> DataFrame:
    """Items of which rare terms lie near each other in a document as in the item: doc, item (its id as a string)."""
    items = materialize(sought(items))
    met = candidates(docs, items, slop, **columns).select("doc", "item").distinct()
    return met.join(_small(items), "item").select("doc", F.explode("ids").alias("item")).distinct()


def mark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one more column ``overlap``: n_words, n_hit (words inside a phrase of
    an item) and items (ids of those items as sorted strings, a null last).

    All other columns and repeated rows stay; a column named ``overlap`` is replaced.
    Null and empty texts have no words and no hits.
    """
    items = materialize(sought(items))
    found = candidates(docs, items, id_col=id_col, text_col=text_col).join(_small(items), "item")
    found = materialize(found.groupBy("doc").agg(F.collect_list(F.struct("ids", "shift", "w")).alias("found")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.join(_small(found), F.col("row")[id_col].eqNullSafe(F.col("doc")), "left")
    rows = rows.withColumn("w", words(F.col("row")[text_col]))
    # Places in the document where phrases of the item really start.
    def size(m: Column) -> Column:
        return F.least(F.size(m["w"]), F.lit(WINDOW))

    places = F.transform(F.coalesce("found", F.array().cast(found.schema["found"].dataType)), lambda m: F.struct(
        m["ids"].alias("ids"), size(m).alias("size"),
        F.transform(F.filter(_starts(m["w"]), lambda i: (i + m["shift"] >= 0) & (
            F.slice("w", F.greatest(i + m["shift"], F.lit(0)) + 1, size(m)) == F.slice(m["w"], i + 1, size(m)))),
            lambda i: i + m["shift"]).alias("at")))
    exact = F.filter(places, lambda m: F.size(m["at"]) > 0)
    rows = rows.select("row", F.size("w").cast("long").alias("n"), exact.alias("m"))
    hit = F.flatten(F.flatten(F.transform("m", lambda m: F.transform(m["at"], lambda p: F.sequence(p, p + m["size"] - 1)))))
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "overlap"], F.struct(
        F.col("n").alias("n_words"), F.size(F.array_distinct(hit)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("m", lambda m: m["ids"])))).alias("items")).alias("overlap"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold no phrase of an item, with their columns unchanged."""
    return mark_overlap(docs, items).where("overlap.n_hit = 0").select(*[F.col(f"`{c}`") for c in docs.columns])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark phrases in all documents: counts per document and a digest of the items."""
    marked = mark_overlap(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return marked.select("doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
                         (F.col("overlap.n_hit") > 0).alias("contaminated"))

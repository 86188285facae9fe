"""A training corpus from raw documents: known language, good quality, no near copies, packed.

Each stage takes (session, documents, input folder) and works on all that the stage before
kept. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language_id, ngram_join, packing, quality_rules
from strata.llm.jobs import tokenizer_file
from strata.llm.scratch import bound_batches, materialize, small_side


def _others(docs: DataFrame) -> Column:
    """All columns but the text, as one: a text goes to Python once, and no name clashes with a result's."""
    return F.struct(F.lit(0).alias("text"), *(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")


def _restored(rows: DataFrame, row: str, docs: DataFrame) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col(f"{row}.`{c}`") for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters (null and empty texts too), and those whose language stays open.

    Ids play no part: rows with a null or shared id, and repeated rows, are judged one by one.
    """
    bound_batches(spark)
    model = language_id.train_language_model(docs)
    found = language_id.predict_language(docs.select(_others(docs), "text"), model, keep=("row", "text"))
    return _restored(found.where("lang_pred != 'und' and score >= 0.5"), "row", docs)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short and repetitive documents, and text that a public tokenizer finds odd.

    Null and empty texts go. Rows with a null or shared id, and repeated rows, are judged one by one.
    """
    bound_batches(spark)
    rows = docs.select(_others(docs), "text", "lang")
    model = tokenizer_file("piece_bpe_32k.model")
    verdicts = quality_rules.quality_verdicts(rows, model, id_column="row", language_column="lang", with_text=True)
    return _restored(verdicts.where("kept"), "doc_id", docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies (5-word runs, similarity 0.8), keep one document.

    Rows are told apart by a hash of id and text. So a clean text stays if its id is also that of
    a copy, copies without an id go, and of rows with equal id and text one stays.
    """
    bound_batches(spark)
    key = F.xxhash64("doc_id", "text")
    found = ngram_join.near_duplicate_components(docs.select(key.alias("doc_id"), "text"), size=5, percent=80)
    found = materialize(found.select(F.col("doc_id").alias("key"), "component_id"), "components")
    copies = small_side(materialize(found.where("key != component_id").select("key").distinct(), "copies"))
    repeated = small_side(materialize(found.groupBy("key").count().where("count > 1").select("key"), "repeated-rows"))
    rows = docs.select(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).join(copies, "key", "left_anti")
    once = rows.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return rows.join(repeated, "key", "left_anti").unionByName(once).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut and pack the documents into sequences of 2048 tokens."""
    bound_batches(spark)
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", no_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs

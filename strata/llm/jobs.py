"""One runnable job per training-data operator: (session, input folder) -> DataFrame.

Jobs read ``documents``, ``pages`` or ``embeddings`` from ``<folder>/<table>.parquet`` and
public vocabularies from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language_id, neighbours, ngram_join, packing, quality_rules, rank_bpe, sentence_pieces, token_files, url_rules, web_archives
from strata.llm.html_text import extract_main_text

#: Hosts and paths with a decision of their own; the longest that fits a URL holds.
HOST_RULES = [
    url_rules.HostRule("block", "net"),
    url_rules.HostRule("allow", "example.net", "/en/"),
    url_rules.HostRule("block", "example.com", "/de/"),
    url_rules.HostRule("allow", "org", "/fr/"),
]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose 4-word runs overlap by at least 85 %."""
    return ngram_join.near_duplicate_components(_read(spark, folder, "documents"), size=4, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Surface counts and tokenizer fertility of every document, with a verdict."""
    return quality_rules.quality_verdicts(_read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), language_column="lang")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to ZIP-packaged WARC archives and read every record back."""
    return web_archives.archive_pages(_read(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_read(spark, folder, "pages"))


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a public SentencePiece vocabulary, decode the ids, and compare."""
    documents = _read(spark, folder, "documents")
    pieces = sentence_pieces.piece_table(spark, tokenizer_file("piece_bpe_32k.model"))
    return sentence_pieces.round_trip(documents, pieces)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be fetched, and by which rule."""
    return url_rules.judge_urls(_read(spark, folder, "pages"), HOST_RULES)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours, by inner product, of every 20th embedding."""
    vectors = _read(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to compressed files, and describe what they read back as."""
    return token_files.token_file_digest(_read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model that never saw the held-out fifth."""
    documents = _read(spark, folder, "documents")
    model = language_id.train_language_model(documents.where(~language_id.held_out()))
    found = language_id.predict_language(documents, model)
    return found.select("doc_id", language_id.held_out().alias("held_out"), F.col("lang_pred"), "score")


def rank_bpe_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a public table of merge ranks, decode the ids, and describe both."""
    return rank_bpe.round_trip(_read(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))

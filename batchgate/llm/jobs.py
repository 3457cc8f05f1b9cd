"""Corpus jobs over a folder of tables, each (spark, folder) -> DataFrame.

The folder holds documents, benchmark, labels, embeddings and pages as parquet.
Tokenizer files are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.backoff_model import score_texts
from batchgate.llm.decontamination import benchmark_passages
from batchgate.llm.language import identify_languages, train_trigrams
from batchgate.llm.personal_data import BASE, listed, personal_data
from batchgate.llm.quality import score_quality, train_quality
from batchgate.llm.repeated_lines import drop_repeated_lines
from batchgate.llm.similar_texts import similar_texts
from batchgate.llm.similar_vectors import similar_vectors
from batchgate.llm.subwords import encode_texts
from batchgate.llm.tables import read_table
from batchgate.llm.token_files import read_token_files, write_token_files
from batchgate.llm.url_rules import judge_urls, url_host
from batchgate.session import work_folder

PIECES, BYTE_BPE = "piece_bpe_32k.model", "byte_bpe_50k.json"
#: Documents scored at least this are good.
GOOD = 0.7


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """A quarter of the documents, whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with the text that they decode to."""
    return encode_texts(read_table(spark, folder, "documents"), tokenizer(PIECES)).withColumn(
        "n_tokens", F.size("ids").cast("long"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of which benchmark items."""
    found = benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to compact files, and read them back."""
    path = work_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer(BYTE_BPE))
    return read_token_files(spark, path)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that many documents repeat."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_texts(read_table(spark, folder, "documents"), words=3, least=Fraction(9, 10))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality(docs.where(~held_out()), read_table(spark, folder, "labels").where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places of spans by kind."""
    found = personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))

    def of(*kinds: str) -> F.Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(listed(of(*BASE)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        F.transform("spans", lambda s: s["score"]).alias("scores"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return judge_urls(read_table(spark, folder, "pages"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return similar_vectors(read_table(spark, folder, "embeddings"))


def page_text(html: F.Column) -> F.Column:
    """What a page shows, without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and every page.

    Documents have a source in the place of a host; pages declare a language in their
    markup and have an address.  The text model learns from documents outside the
    held-out quarter.
    """
    docs = read_table(spark, folder, "documents")
    model = train_trigrams(docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang"))
    host = url_host(F.col("url"))
    missing = F.lit(None).cast("string")
    texts = docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", missing.alias("markup"),
                        missing.alias("suffix"), F.col("source").alias("host"), F.lit("documents").alias("domain"))
    pages = read_table(spark, folder, "pages").select(
        F.lit(None).cast("long").alias("doc_id"), "page_id", page_text(F.col("html")).alias("text"),
        F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1)), F.lit("")).alias("markup"),
        F.nullif(F.substring_index(host, ".", -1), F.lit("")).alias("suffix"), host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"))
    return identify_languages(texts.unionByName(pages), model).select("doc_id", "page_id", "language", "confidence")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, under a language model of nine tenths of them."""
    held = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(read_table(spark, folder, "documents"), ~held).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Corpus jobs over the raw tables; each takes the session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, exact_dedup, mixing, near_duplicates, packing, quality_rules, secret_scan, toxicity, url_rules, web_archive
from quarry.session import run_dir
from quarry.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with identical text, and which one stays."""
    return exact_dedup.exact_copies(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled ones is held out of the training."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    training = read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]).filter(~held_out)
    lexicon = toxicity.learn_lexicon(toxicity.labelled_sample(docs, training, "toxic"))
    scores = toxicity.toxicity_scores(docs, lexicon)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store all pages as web archives and list their captures as read back from there."""
    pages = read_table(spark, sf_dir, "pages", ["page_id", "url", "html"])
    history = web_archive.archive_pages(pages, run_dir(spark, "web-archives"))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "range", "place")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters or more."""
    return near_duplicates.near_copies(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages may be used, by rules on their host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, sf_dir, "pages", ["page_id", "url"]), rules)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text figures of every document, and whether it is prose that is worth keeping."""
    verdicts = quality_rules.quality_verdicts(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    return verdicts.drop("clean_text", "document")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    return bpe.token_digests(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), vocabulary_path())


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of passwords, keys and other secrets in every document, without the secrets themselves."""
    found = secret_scan.scan_secrets(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, by source weights of 5, 2 and 1 in turn."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents", ["doc_id", "text", "source"]), SOURCE_WEIGHTS)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document's tokens go in training sequences of 4,096 ids; id 1 closes a document."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), vocabulary_path(), end_id=1)

"""Reports over a folder of corpus tables, each ``fn(spark, data_dir) -> DataFrame``.

``documents`` has ``doc_id, text, lang, source``, and ``pages`` has ``page_id, url, html``. Every report
reads its whole table and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.llm import (
    byte_bpe,
    content_chunks,
    huffman_ids,
    language_filters,
    main_text,
    ngram_scores,
    quality_classifier,
    ranked_search,
    source_mix,
)
from cohortml.llm.compression_rules import compression_rules
from cohortml.llm.language_filters import in_fold
from cohortml.llm.near_duplicates import near_duplicates


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a model of the others; one fold of seven is held out of training."""
    docs = _documents(spark, data_dir)
    held_out = in_fold("doc_id", 7, 2)
    scores = ngram_scores.score(docs, docs.where(~held_out), trained=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document by its text; one fold of four is held out of training."""
    docs = _documents(spark, data_dir)
    held_out = in_fold("doc_id", 4, 2)
    model = language_filters.train(docs.where(~held_out))
    return language_filters.predict(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and the digest of the text decoded from them."""
    return byte_bpe.encode(_documents(spark, data_dir), keep=["doc_id"], decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_pair_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document by its distinct word pairs, from a similarity of 0.8 up."""
    return near_duplicates(_documents(spark, data_dir), size=2, percent=80)


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether it passes the compression rules."""
    return compression_rules(_documents(spark, data_dir), keep=["doc_id"])


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return main_text.extract_main_text(pages, main_text.train(pages), keep=["page_id", "url"])


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token ids, read them back, and report place and checksum of each."""
    path = huffman_ids.store_tokens(_documents(spark, data_dir))
    return huffman_ids.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk fingerprints of each document and of an edited version, and how alike they are."""
    return content_chunks.edit_robustness(_documents(spark, data_dir))


def weighted_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3, 1, ... in order of name."""
    sized = _documents(spark, data_dir).select("doc_id", "source", source_mix.word_count("text").alias("size"))
    return source_mix.mix_sources(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best fit each benchmark item by the words they share."""
    return ranked_search.search(spark.read.parquet(f"{data_dir}/benchmark.parquet"), _documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality by its words; one fold of three is held out of training."""
    docs, labels = _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = in_fold("doc_id", 3, 1)
    weights = quality_classifier.train(docs, labels.where(~held_out), "quality")
    scored = quality_classifier.score(docs, weights, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")

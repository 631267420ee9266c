"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept (``doc_id, text, lang, source`` and any
other columns) and is written as Parquet in the shared folder before the next one reads it,
so a lost executor costs at most part of one stage. Only the last stage returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.llm import byte_bpe, language_filters, source_mix
from cohortml.llm.compression_rules import compression_rules
from cohortml.llm.near_duplicates import near_duplicates
from cohortml.session import job_folder

#: Share of a text's n-grams that its language must contain; prose has 0.5 and more, noise below 0.1.
LEAST_LANGUAGE_SHARE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language of the labelled ones, also if two of these are too alike to tell which."""
    model = language_filters.train(docs)
    plain = docs.withColumnsRenamed({c: f"_{i}" for i, c in enumerate(docs.columns)})
    text = plain.columns[docs.columns.index("text")]
    found = language_filters.predict(plain, model, text_col=text, keep=plain.columns)
    kept = found.where((F.col("lang_pred") != language_filters.UNKNOWN) & (F.col("share") >= LEAST_LANGUAGE_SHARE))
    return kept.select(*[F.col(p).alias(c) for p, c in zip(plain.columns, docs.columns)])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of at least 50 words that are neither repetitive nor noise."""
    plain = docs.withColumnsRenamed({c: f"_{i}" for i, c in enumerate(docs.columns)})
    text = plain.columns[docs.columns.index("text")]
    kept = compression_rules(plain, text_col=text, keep=plain.columns).where("kept")
    return kept.select(*[F.col(p).alias(c) for p, c in zip(plain.columns, docs.columns)])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and all without an id."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for, up to three times."""
    names = {c: f"_{i}" for i, c in enumerate(docs.columns)}
    sized = docs.withColumnsRenamed(names).withColumn("size", source_mix.word_count(names["text"]))
    mixed = source_mix.mix_sources(sized, source_col=names["source"], tie_col=names["doc_id"])
    return source_mix.take_copies(mixed).select(*[F.col(p).alias(c) for c, p in names.items()])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document in the mix, with offsets and the digest of the text decoded from them."""
    encoded = byte_bpe.encode(docs, keep=["doc_id", "source"], decoded=True)
    return encoded.withColumns({"n_tokens": F.size("ids").cast("long"), "decoded_sha256": F.sha2("decoded", 256)}).drop("decoded")


STAGES = [
    ("identify_language", identify_language),
    ("quality_rules", quality_rules),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; returns the encoded documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = job_folder(spark, "corpus")
    for at, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{at}-{name}")
        docs = spark.read.parquet(f"{folder}/{at}-{name}")
    return docs

"""Corpus operators with their production settings, each exposed as a function of `(spark, data_dir)`.

The data directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet`
(doc_id, toxic) and `pages.parquet` (page_id, url, html).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from hearthlake.llm.exact_dedup import find_exact_duplicates
from hearthlake.llm.jaccard_join import find_near_duplicate_components
from hearthlake.llm.licenses import with_licenses
from hearthlake.llm.mixing import compute_sampling_plan
from hearthlake.llm.pieces import encode_pieces
from hearthlake.llm.quality import with_quality
from hearthlake.llm.quality_floors import fit_floors
from hearthlake.llm.token_files import (
    SequenceFormat,
    read_token_documents,
    write_token_files,
)
from hearthlake.llm.topics import token_count_and_topic
from hearthlake.llm.toxicity import fit_toxicity_model, with_toxicity
from hearthlake.llm.vocabularies import PIECE_MODEL, WORD_TOKENIZER, tokenizer_file
from hearthlake.llm.warc import read_warc, write_warc
from hearthlake.sources.tables import table_path
from hearthlake.storage.scratch import materialize, new_scratch_path

END_OF_DOCUMENT = 2
# One in this many documents is held out from training.
FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with all its columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical document and the size of its exact-duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of their notices."""
    return with_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "license_matches"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and its connected component at 75% Jaccard similarity."""
    return find_near_duplicate_components(read_documents(spark, data_dir))


def dropout_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids with 10% BPE-dropout, and whether they decode back to its text."""
    encoded_df = encode_pieces(
        read_documents(spark, data_dir), tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "lossless")


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Arrow token files, then read back each document's location, size and checksum."""
    output_dir = output or new_scratch_path(spark, "tokens")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        tokenizer_path,
        SequenceFormat(END_OF_DOCUMENT),
    )
    return read_token_documents(spark, output_dir, with_ids=False)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% `held_out` split."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    model = fit_toxicity_model(docs, labels.where(~is_held_out))
    return with_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stratum, token count, calibrated sampling rate and whether it is sampled."""
    docs = read_documents(spark, data_dir)
    stats_df = docs.select(
        "doc_id", "source", "lang", token_count_and_topic(docs).alias("measured")
    )
    plan_df = compute_sampling_plan(
        materialize(stats_df.select("doc_id", "source", "lang", "measured.*"))
    )
    return plan_df.withColumn("kept", col("copies") > 0)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules calibrated to the corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_quality(docs, rules=fit_floors(docs)).drop("text")


def warc_contents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read back each page's payload size, digest and record type."""
    output_dir = output or new_scratch_path(spark, "archives")
    write_warc(
        spark.read.parquet(table_path(data_dir, "pages")),
        output_dir,
        datetime.now(timezone.utc),
    )
    return read_warc(spark, output_dir, with_payloads=False).drop("url")

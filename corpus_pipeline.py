"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. The first four
return rows of `docs` with all columns unchanged, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthlake.llm.exact_dedup import drop_exact_duplicates
from hearthlake.llm.jaccard_join import drop_near_duplicates
from hearthlake.llm.mixing import mix_documents
from hearthlake.llm.pieces import encode_pieces
from hearthlake.llm.quality import drop_low_quality
from hearthlake.llm.quality_floors import fit_floors
from hearthlake.llm.queries import read_documents
from hearthlake.llm.vocabularies import PIECE_MODEL, tokenizer_file
from hearthlake.storage.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, incompressible or repetitive texts using corpus-fitted thresholds. Null or empty counts as short."""
    return drop_low_quality(docs, rules=fit_floors(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the smallest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with a null id or no words are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the tokens, balancing sources, languages and topics. A null source or language is its own group."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `lossless`. Null and empty texts produce no token ids."""
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet on shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

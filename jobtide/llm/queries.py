"""The operations of this package over a dataset folder, one function each.

Tokenizer files are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from jobtide.llm import (
    decontaminate, lexical_search, near_dedup, page_text, passage_dedup, personal_data, phrases, quality, repeated_bytes, sentencepiece_codec,
    sharding, token_records,
)
from jobtide.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with a SentencePiece model."""
    return sentencepiece_codec.document_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids as binary records and read them back."""
    return token_records.document_tokens(spark, read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontaminate.contaminated(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal documents."""
    return near_dedup.document_near_duplicates(spark, read_table(spark, data_dir, "documents"))


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents hold."""
    return passage_dedup.document_passages(spark, read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(spark, read_table(spark, data_dir, "pages"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place, with shards of near equal size."""
    return sharding.document_shards(spark, read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.document_personal_data(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return quality.document_quality(read_table(spark, data_dir, "documents"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest to every benchmark item by their common terms."""
    return lexical_search.benchmark_search(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without long strings that stand elsewhere too."""
    return repeated_bytes.document_repeated_bytes(spark, read_table(spark, data_dir, "documents"))


def fixed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest fixed phrases of every language."""
    return phrases.document_phrases(spark, read_table(spark, data_dir, "documents"))

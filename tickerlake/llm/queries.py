"""The corpus operators applied to a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickerlake.jobs import read_input
from tickerlake.llm import (exact_copies, language_profiles, license_scan, near_copies, packing, page_templates,
                            perplexity, piece_transducer, quality_ranking, token_alignment, vector_copies,
                            warc)


def tokenizer_path(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies.mark_exact_copies(read_input(spark, data_dir, "documents"))


def near_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_copies.mark_near_copies(spark, read_input(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens in training sequences."""
    return packing.pack_documents(spark, read_input(spark, data_dir, "documents"),
                                  tokenizer_path("word_bpe_49k.json"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its learned quality score."""
    return quality_ranking.rate_quality(read_input(spark, data_dir, "documents"),
                                        read_input(spark, data_dir, "labels"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its surface counts, perplexity and verdict."""
    return perplexity.rate_documents(spark, read_input(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its predicted language."""
    return language_profiles.identify_languages(read_input(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licences it names or grants."""
    return license_scan.scan_licenses(spark, read_input(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its WARC record reads."""
    return warc.archive_pages(spark, read_input(spark, data_dir, "pages"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its main text."""
    return page_templates.extract_main_text(spark, read_input(spark, data_dir, "pages"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids."""
    return piece_transducer.encode_documents(read_input(spark, data_dir, "documents"),
                                             tokenizer_path("piece_bpe_32k.model"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding vector with its links and its group of near copies."""
    return vector_copies.mark_vector_copies(spark, read_input(spark, data_dir, "embeddings"))


def token_alignment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how a byte-level and a piece tokenizer line up in it."""
    return token_alignment.align_tokenizers(spark, read_input(spark, data_dir, "documents"),
                                            tokenizer_path("byte_bpe_50k.json"),
                                            tokenizer_path("piece_bpe_32k.model")).texts

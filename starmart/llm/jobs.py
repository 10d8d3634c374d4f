"""Corpus jobs over the tables of one folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import (
    bilinear_model,
    decontamination,
    jaccard_join,
    license_scan,
    line_rules,
    main_text,
    personal_data,
    quality_model,
    source_mix,
    spelling_variants,
    token_store,
    url_rules,
    whitening,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, their places and licence labels of every document."""
    return license_scan.license_report(license_scan.scan_licenses(table(spark, folder, "documents")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontamination.contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def line_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = line_rules.apply_rules(table(spark, folder, "documents"), carry=["doc_id"])
    return judged.select("doc.doc_id", *[c for c in judged.columns if c not in ("doc", "lost_lines")])


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    mixed = source_mix.mix_sources(table(spark, folder, "documents"), carry=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind and all spans."""
    return personal_data.personal_data_report(personal_data.find_personal_data(table(spark, folder, "documents")))


def tokenizer_file() -> str:
    """The vocabulary named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_id_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the stored shards."""
    return token_store.read_tokens(token_store.write_tokens(table(spark, folder, "documents"), tokenizer_file()))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_pages(table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good the text of every document is, learned from labelled documents."""
    return quality_model.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document under a unigram and a neural language model."""
    return bilinear_model.score_documents(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"))


def spelling_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every word, from words of the documents that some misprints were added to."""
    return spelling_variants.group_variants(spelling_variants.count_words(table(spark, folder, "documents"), misprints=True))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every web page is allowed or blocked."""
    return url_rules.judge_urls(table(spark, folder, "pages"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 largest whitened components of every embedding."""
    return whitening.whiten(table(spark, folder, "embeddings"))

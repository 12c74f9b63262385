"""Corpus jobs: each applies one operator to a whole stored table.

Every job takes the session and the folder that holds the input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import alignment, decontamination, html_text, language, lines, near_duplicates, overlap_join, packing, passages, quality, suffixes, url_filter
from sensorlake.llm.tables import stored
from sensorlake.sources.tables import read_table, spread_for_cpu

#: Sites with a standing verdict.
SITE_RULES = (
    url_filter.SiteRule("allow", "com"),
    url_filter.SiteRule("block", "example.com", "/en/"),
    url_filter.SiteRule("allow", "www.example.com", "/en/"),
    url_filter.SiteRule("block", "net", "/es/"),
    url_filter.SiteRule("block", "net", "/fr/"),
)
#: End-of-document token of the packed sequences.
END_ID = 2


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spread_for_cpu(read_table(spark, data_dir, "documents").select(*columns))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    return quality.judge_quality(_documents(spark, data_dir, "doc_id", "text"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every web page."""
    pages = spread_for_cpu(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return html_text.extract_main_text(pages, html_text.learn_tag_costs(pages))


def held_out(doc_id: str = "doc_id"):
    """One document in five is kept from training."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of four in five."""
    docs = _documents(spark, data_dir, "doc_id", "text", "lang")
    model = language.learn_languages(docs.where(~held_out()))
    found = language.identify_languages(docs.drop("lang"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packing_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _documents(spark, data_dir, "doc_id", "text")
    pieces = packing.cut_documents(docs, tokenizer, END_ID).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    packed = packing.pack_pieces(pieces, packing.group_count(docs))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates.find_near_duplicates(_documents(spark, data_dir, "doc_id", "text"))


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that appeared before."""
    return lines.remove_repeated_lines(_documents(spark, data_dir, "doc_id", "text"))


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the matching passages."""
    docs = _documents(spark, data_dir, "doc_id", "text")
    return decontamination.find_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has, too."""
    return passages.find_repeated_passages(_documents(spark, data_dir, "doc_id", "text"))


def repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses without strings of 50 bytes that an earlier one has, and a digest of the rest."""
    left = suffixes.remove_repeated_strings(_documents(spark, data_dir, "doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of every document line up, with a digest of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align_tokens(_documents(spark, data_dir, "doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rated = alignment.rate_links(stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned_tokens"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def shared_ngrams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word shingles."""
    return overlap_join.join_by_overlap(_documents(spark, data_dir, "doc_id", "text"))

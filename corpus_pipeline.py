"""A corpus from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents
its predecessor kept and the folder of the input tables; all but the last
return documents with the same columns. ``run`` writes every stage's result
to the shared workspace and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import decontamination, language, lines, near_duplicates, packing
from sensorlake.llm.jobs import END_ID
from sensorlake.llm.tables import stored
from sensorlake.sources.tables import read_table


def drop_wordless(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Identify the language of every text, learned from the labelled ones, and drop texts without letters, which are in none."""
    return language.label_languages(docs, language.learn_languages(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that appeared before, and documents of which that leaves nothing of their own."""
    cleaned = lines.drop_leftovers(stored(lines.remove_repeated_lines(docs), "cleaned_lines"), docs)
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_pieces(packing.cut_documents(docs, tokenizer, END_ID), packing.group_count(docs))


STAGES = [
    ("language", drop_wordless),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs

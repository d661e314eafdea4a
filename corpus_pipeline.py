"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and all but the last
return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.llm.common import read_table, written
from logtally.llm.jaccard_join import keep_one_of_each
from logtally.llm.line_spread import remove_boilerplate
from logtally.llm.mixing import mix_sources
from logtally.llm.packing import pack_documents
from logtally.llm.quality_rules import keep_good, rules_from_labels
from logtally.llm.queries import tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules learned from the labelled ones."""
    return keep_good(docs, rules_from_labels(docs, read_table(spark, sf_dir, "labels")))


def boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that many sources share.

    A document of which nothing is left is a copy of text that another one keeps.
    """
    cleaned = remove_boilerplate(docs)
    emptied = "n_removed_lines > 0 and trim(text) = ''"
    return cleaned.where(f"not coalesce({emptied}, false)").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs, words=5, percent=80)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once or more: scarce sources are read up to twice as often as the largest.

    The rows are stored in the order of the mix, so that neighbours are packed together.
    """
    return mix_sources(docs, max_repeats=2.0).orderBy("mix_order").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1024."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality),
    ("line dedup", boilerplate),
    ("near duplicates", near_duplicates),
    ("source mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` of a data folder; each stage's result is stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

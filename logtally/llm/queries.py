"""Each operator applied to a whole table of a data folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.byte_bpe import decode_ids, encode_texts
from logtally.llm.common import read_table
from logtally.llm.jaccard_join import similar_documents
from logtally.llm.line_spread import remove_boilerplate
from logtally.llm.mixing import estimated_tokens, mix_sources
from logtally.llm.packing import pack_documents
from logtally.llm.quality_rules import judge_documents, rules_from_labels
from logtally.llm.sharding import assign_shards
from logtally.llm.suffix_dedup import remove_repeats
from logtally.llm.toxicity import score_toxicity, train_on_labels
from logtally.llm.va_search import nearest
from logtally.llm.web_archive import read_records, record_places, write_archives
from logtally.session import new_work_dir


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return remove_boilerplate(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and verdict, by rules learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return judge_documents(docs, rules_from_labels(docs, read_table(spark, folder, "labels")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has, as a checksum."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of all documents, with no source read more than twice as often as another."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", estimated_tokens("text").alias("n_tokens")
    )
    return mix_sources(docs, max_repeats=2.0, tokens=F.col("n_tokens"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 1024-token sequences, each piece with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a fifth of the ids is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_on_labels(docs, read_table(spark, folder, "labels"), learn_from=~held_out)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 40 and its place in it, decided by its id."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(docs, "doc_id", 40, order=["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back by byte ranges."""
    store = new_work_dir(spark, "web-archives")
    archives = write_archives(read_table(spark, folder, "pages"), store)
    return read_records(record_places(archives, store), store).drop("url", "html")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and what they decode to, as checksums."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = encode_texts(read_table(spark, folder, "documents"), ranks)
    return decode_ids(tokens.select("doc_id", "ids"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_digests(found: DataFrame) -> DataFrame:
    """Per text: how many runs it has, the one with the most periods, and checksums of runs and text."""
    each = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    # Runs of equal exponent have equal quotients here while length times period is below 2**52.
    ranked = F.transform(
        "runs", lambda r: F.struct((r["length"] / r["period"]).alias("e"), -r["start"], -r["period"], r.alias("run"))
    )
    best = F.array_max(ranked)["run"]
    return found.select("*", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(each, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

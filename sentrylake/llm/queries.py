"""Runnable corpus jobs: each takes (spark, data_dir) and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, chat_format, cover_tree, divergence, fill_middle, html_text, mixing, quality_rules, sharding,
               simhash, suffix_dedup, toxicity, weak_labels)
from .storage import corpus_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group it belongs to."""
    groups = simhash.near_duplicates(corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix takes."""
    plan = mixing.mixture(corpus_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "slices")


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; row counts per shard are at most one apart."""
    placed = sharding.interleaved_shards(corpus_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Encode every text of ``docs`` and decode its ids; return lengths and digests of both."""
    return bpe.digests(bpe.encode(docs, definition), definition)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return token_digests(corpus_table(spark, data_dir, "documents"), tokenizer_definition())


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    rest = suffix_dedup.without_repeats(corpus_table(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.FactorizationMachine:
    return toxicity.train(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from labels of those that are not held out."""
    docs = corpus_table(spark, data_dir, "documents")
    model = toxicity_model(docs, corpus_table(spark, data_dir, "labels"))
    return (toxicity.with_scores(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = corpus_table(spark, data_dir, "pages")
    return (html_text.with_main_text(pages.select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the line-first cleaning verdict of every document."""
    ruled = quality_rules.with_rules(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ruled.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "lost")


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document as weak labels teach it, and whether it is good enough to keep."""
    judged = weak_labels.quality_scores(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "posterior", F.col("quality").alias("score"), (F.col("quality") >= 0.5).alias("kept"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return cover_tree.top_inner_products(corpus_table(spark, data_dir, "embeddings"), lambda key: key % 50 == 0)


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text, as digests of it and of the text it gives back."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    output, form = F.col("output"), F.col("form")
    cut = (fill_middle.with_middle_moved(docs).drop("text")
           .withColumns({"_parts": fill_middle.parts(output, form), "_text": fill_middle.restored(output, form)}))
    return cut.select("doc_id", F.col("n_tokens").alias("n"), "form",
                      F.char_length("_parts.prefix").cast("bigint").alias("prefix_chars"),
                      F.char_length("_parts.middle").cast("bigint").alias("middle_chars"),
                      F.sha2(output.cast("binary"), 256).alias("output_sha256"),
                      F.sha2(F.col("_text").cast("binary"), 256).alias("restored_sha256"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Each conversation's training text, read back: digests of its turns and of what the loss covers."""
    texts = chat_format.chat_segments(turns).select(
        "conv_id", chat_format.learnt_text(F.col("segments")).alias("_learnt"),
        chat_format.training_text(F.col("segments")).alias("_text"))
    read = texts.withColumn("_turns", chat_format.read_turns(F.col("_text")))
    told = F.array_join(F.transform("_turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("_turns").cast("bigint").alias("n_turns"),
                       F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                       F.char_length("_learnt").cast("bigint").alias("loss_chars"),
                       F.sha2(F.col("_learnt").cast("binary"), 256).alias("loss_sha256"),
                       F.char_length("_text").cast("bigint").alias("formatted_chars"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the word use of each source differs from the other sources of its language, and in which terms."""
    return divergence.source_divergence(corpus_table(spark, data_dir, "documents"))

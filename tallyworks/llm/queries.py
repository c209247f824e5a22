"""The corpus operators with their production settings, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import binary, chat, line_dedup, packing, passages, quality, repair, repeats, simhash, token_counts, urls
from tallyworks.llm.common import documents


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed id matrices with segment lengths and position resets."""
    return binary.packed_matrices(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))


def token_counts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counted = token_counts.count_tokens(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return packing.pack(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Digests of all formatted conversations, read back from the formatted texts."""
    turns, learned = chat.read_turns(F.col("formatted")), F.array_join("learned", "")
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        chat.format_conversations(conversations)
        .withColumns({"turns": turns, "learned": chat.read_learned(F.col("formatted"), F.col("loss_spans"))})
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
            F.char_length(learned).cast("long").alias("loss_chars"),
            F.sha2(learned, 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, the edits that repair it, and a digest of the result."""
    turns = repair.repair_turns(conversations)
    faults = [F.count_if(F.col("repair.fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    edits = F.transform(F.array_sort(F.collect_list(F.struct("repair.place", "repair.edits"))), lambda turn: turn["edits"])
    judged = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *faults,
        F.count_if("repair.illegal").alias("illegal"),
        F.sum("repair.cost").alias("cost"),
        F.translate(F.array_join(edits, ""), "UAua", "IIRR").alias("audit"),
    )
    line = F.struct("place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = F.transform(F.array_sort(F.collect_list(line)), lambda turn: turn["line"])
    texts = repair.repaired_turns(turns).groupBy(F.col("conv_id").alias("conv")).agg(F.array_join(lines, "\n").alias("whole"))
    joined = judged.join(texts, F.col("conv_id").eqNullSafe(F.col("conv")), "left").drop("conv")
    return joined.withColumn("repaired_sha256", F.sha2(F.coalesce("whole", F.lit("")), 256)).drop("whole")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    return quality.judge(documents(spark, tables_dir)).select("doc_id", "quality.*").drop("cleaned")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, those dropped as common, and a digest of the text that stays."""
    return line_dedup.dedup_lines(documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it is in."""
    return simhash.near_duplicates(documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return urls.judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def removed_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the strings of 400 bytes that recur in the corpus."""
    kept = repeats.remove_repeats(documents(spark, tables_dir))
    removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    return kept.select("doc_id", "n_bytes", removed, "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def removed_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the passages of 20 words that were told before."""
    kept = passages.remove_told_passages(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

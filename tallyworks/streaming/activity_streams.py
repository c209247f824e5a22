"""Streaming jobs over the activity stream.

All of them first drop redelivered copies with a streaming ``dropDuplicates``.

* With no ``lateness`` (the default for the running tables) the state holds one key
  per activity id, spread over the shuffle partitions of the state store, so a copy
  is recognised however late and in whatever order it arrives.
* With a ``lateness`` (the hourly counts, whose input promises at most six hours of
  delay) the dedup is watermarked on ``postedTime``: copies are equal in every column,
  so ``(id, postedTime)`` identifies an activity and its state expires once the
  watermark passes -- bounded state, at the price of trusting the delay bound.

The running values live in the state of a streaming aggregation; the output tables hold
each value that changed, and their readers take the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.activities import hashtag_counts, hashtag_texts, mention_counts
from tallyworks.streaming.common import ACTIVITY_LATENESS, append_rows, read_latest, upsert_running_values


def deduplicated(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Each activity once, however often and in whichever batches it is delivered.

    ``lateness`` bounds the dedup state by event time; leave it unset when the input
    gives no bound on how late a first delivery may come.
    """
    if lateness is None:
        return stream.dropDuplicates(["id"])
    return stream.withWatermark("postedTime", lateness).dropDuplicates(["id", "postedTime"])


# --- running counts --------------------------------------------------------------------

def hashtag_counts_stream(stream: DataFrame, table: str, checkpoint: str, lateness: str | None = None) -> None:
    """Running hashtag use counts over distinct activities."""
    slim = deduplicated(stream.select("id", "postedTime", "twitter_entities"), lateness)
    upsert_running_values(hashtag_counts(slim), table, checkpoint)


def read_hashtag_counts(spark: SparkSession, table: str) -> DataFrame:
    """``(tag, occurrences)`` so far."""
    return read_latest(spark, table, "tag")


def mention_counts_stream(stream: DataFrame, table: str, checkpoint: str, lateness: str | None = None) -> None:
    """Running mention counts (shared objects only) over distinct activities."""
    slim = deduplicated(stream.select("id", "postedTime", "object"), lateness)
    upsert_running_values(mention_counts(slim), table, checkpoint)


def read_mention_counts(spark: SparkSession, table: str) -> DataFrame:
    """``(user_name, occurrences)`` so far."""
    return read_latest(spark, table, "user_name")


# --- hourly counts ---------------------------------------------------------------------

def _hourly(stream: DataFrame, lateness: str) -> DataFrame:
    """``(window_start, tag, occurrences)``; an hour's state goes once the watermark has passed its end."""
    slim = deduplicated(stream.select("id", "postedTime", "twitter_entities"), lateness)
    uses = hashtag_texts(slim, keep=["postedTime"])
    counts = uses.groupBy(F.window("postedTime", "1 hour").alias("w"), "tag").agg(F.count("*").alias("occurrences"))
    return counts.select(F.col("w.start").alias("window_start"), "tag", "occurrences")


def hourly_hashtag_counts_stream(stream: DataFrame, table: str, checkpoint: str, lateness: str = ACTIVITY_LATENESS) -> None:
    """Running hashtag counts per UTC hour of posting, late activities counted in their own hour."""
    upsert_running_values(_hourly(stream, lateness), table, checkpoint)


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """``(window_start, tag, occurrences)`` so far, hours that may still change included."""
    return read_latest(spark, table, "window_start", "tag")


def final_hashtag_hours_stream(stream: DataFrame, table: str, checkpoint: str, lateness: str = ACTIVITY_LATENESS) -> None:
    """Append the counts of each hour to ``table`` once, as soon as no activity can change them any more."""
    append_rows(_hourly(stream, lateness), table, checkpoint)


# --- account upserts -------------------------------------------------------------------

def account_activity_upsert(stream: DataFrame, table: str, checkpoint: str, lateness: str | None = None) -> None:
    """Upsert per-account summaries: posts, first/last posting time, latest display name."""
    posts = deduplicated(stream.select("id", "postedTime", "actor"), lateness)
    named = F.when(
        F.col("actor.displayName").isNotNull(), F.struct("postedTime", "id", F.col("actor.displayName").alias("name"))
    )
    accounts = (
        posts.where(F.col("actor.id").isNotNull())
        .groupBy(F.col("actor.id").alias("actor_id"))
        .agg(
            F.count("*").alias("posts"),
            F.min("postedTime").alias("first_seen"),
            F.max("postedTime").alias("last_seen"),
            F.max(named).getField("name").alias("display_name"),
        )
    )
    upsert_running_values(accounts, table, checkpoint)


def read_account_table(spark: SparkSession, table: str) -> DataFrame:
    """``(actor_id, posts, first_seen, last_seen, display_name)``, one row per account."""
    return read_latest(spark, table, "actor_id")


# --- exactly-once dedup ----------------------------------------------------------------

def activity_dedupe_stream(stream: DataFrame, table: str, checkpoint: str, lateness: str | None = None) -> None:
    """Append each distinct activity to ``table`` exactly once."""
    append_rows(deduplicated(stream, lateness), table, checkpoint)

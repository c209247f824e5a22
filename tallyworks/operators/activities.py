"""Rankings and counts over the nested social-activity stream.

Each activity is one nested record: ``actor`` (id, displayName, languages), top-level
``twitter_entities`` (hashtags, user_mentions) and the shared ``object`` with its own
``twitter_entities.user_mentions``.  Redelivered activities repeat as exact copies; the
plain counts take rows as given, the ``distinct`` variants count each id once.

All counts are two-phase hash aggregations (partial counts before the shuffle), so a
few very busy accounts or tags never concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.timeparse import utc_day
from tallyworks.functions.tokens import split_tokens
from tallyworks.operators.ranking import top_k
from tallyworks.operators.words import word_count

MENTIONS_PATH = "object.twitter_entities.user_mentions"
HASHTAGS_PATH = "twitter_entities.hashtags"


def project_nested(activities: DataFrame, *paths: str) -> DataFrame:
    """Select top-level or dotted nested fields, named by their last path element.

    Only the selected leaves are read from a columnar source (nested schema pruning).
    """
    return activities.select(*[F.col(p).alias(p.split(".")[-1]) for p in paths])


def distinct_activities(activities: DataFrame) -> DataFrame:
    """One row per activity id; copies of a redelivered activity are equal, so any one is kept."""
    return activities.dropDuplicates(["id"])


def mention_names(activities: DataFrame, path: str = MENTIONS_PATH, keep: list[str] | None = None) -> DataFrame:
    """One row per non-NULL mention name (``user_name``); NULL or empty arrays give none."""
    keep = keep or []
    exploded = activities.select(*keep, F.explode(F.col(path)).alias("_m"))
    return exploded.select(*keep, F.col("_m.name").alias("user_name")).where(
        F.col("user_name").isNotNull()
    )


def hashtag_texts(activities: DataFrame, path: str = HASHTAGS_PATH, keep: list[str] | None = None) -> DataFrame:
    """One row per non-NULL hashtag text (``tag``), case and blanks kept."""
    keep = keep or []
    exploded = activities.select(*keep, F.explode(F.col(path)).alias("_h"))
    return exploded.select(*keep, F.col("_h.text").alias("tag")).where(F.col("tag").isNotNull())


def mention_counts(activities: DataFrame, path: str = MENTIONS_PATH) -> DataFrame:
    """``(user_name, occurrences)``: mentions per exact name in the shared objects."""
    return mention_names(activities, path).groupBy("user_name").agg(F.count("*").alias("occurrences"))


def hashtag_counts(activities: DataFrame, path: str = HASHTAGS_PATH) -> DataFrame:
    """``(tag, occurrences)``: uses per case-sensitive hashtag text."""
    return hashtag_texts(activities, path).groupBy("tag").agg(F.count("*").alias("occurrences"))


def language_counts(activities: DataFrame) -> DataFrame:
    """``(languages, occurrences)``: activities per whole, ordered language list."""
    return (
        activities.select(F.col("actor.languages").alias("languages"))
        .where(F.col("languages").isNotNull())
        .groupBy("languages")
        .agg(F.count("*").alias("occurrences"))
    )


def user_activity_counts(activities: DataFrame) -> DataFrame:
    """``(id, user_name, tweets)`` per account over rows with a display name.

    The name is the one on the account's earliest activity (ties: smallest activity id,
    then smallest name), so a renamed account keeps a single, deterministic row.
    """
    named = activities.select(
        F.col("actor.id").alias("id"),
        F.col("actor.displayName").alias("name"),
        F.col("postedTime"),
        F.col("id").alias("activity_id"),
    ).where(F.col("name").isNotNull())
    return named.groupBy("id").agg(
        F.min(F.struct("postedTime", "activity_id", "name")).getField("name").alias("user_name"),
        F.count("*").alias("tweets"),
    )


def top_mentions(activities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned names, ties by name ascending."""
    return top_k(mention_counts(activities), [F.desc("occurrences"), F.asc("user_name")], k)


def rarest_hashtags(activities: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` least used hashtags, ties by tag ascending."""
    return top_k(hashtag_counts(activities), [F.asc("occurrences"), F.asc("tag")], k)


def top_hashtags(activities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags, ties by tag ascending."""
    return top_k(hashtag_counts(activities), [F.desc("occurrences"), F.asc("tag")], k)


def top_languages(activities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common language lists, ties by list order (shorter prefix first)."""
    return top_k(language_counts(activities), [F.desc("occurrences"), F.asc("languages")], k)


def top_users(activities: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most active accounts, ties by account id ascending with NULL last."""
    counts = user_activity_counts(activities).select("id", "user_name", "tweets")
    return top_k(counts, [F.desc("tweets"), F.asc_nulls_last("id")], k)


def posts_by_display_name(activities: DataFrame, display_name: str) -> DataFrame:
    """Every activity whose ``actor.displayName`` equals ``display_name`` exactly.

    The name is bound as a literal value, never spliced into query text, and the
    predicate is a plain nested-field equality that the scan can push down.
    """
    return activities.where(F.col("actor.displayName") == F.lit(display_name))


def hashtag_counts_by_language(activities: DataFrame) -> DataFrame:
    """``(languages, tag, occurrences)`` over rows with a non-NULL language list."""
    with_lang = activities.select(
        F.col("actor.languages").alias("languages"), F.col(HASHTAGS_PATH).alias("_tags")
    ).where(F.col("languages").isNotNull())
    tags = hashtag_texts(with_lang, "_tags", keep=["languages"])
    return tags.groupBy("languages", "tag").agg(F.count("*").alias("occurrences"))


def mention_pairs(activities: DataFrame) -> DataFrame:
    """``(actor_id, user_name, occurrences)`` over distinct activities."""
    slim = activities.select(
        "id", F.col("actor.id").alias("actor_id"), F.col(MENTIONS_PATH).alias("_mentions")
    )
    # Copies of an activity are equal in every column, so a keys-only distinct over the
    # slim projection removes them with a hash aggregate (no sort, no value buffers).
    once = slim.distinct().where(F.col("actor_id").isNotNull())
    names = mention_names(once, "_mentions", keep=["actor_id"])
    return names.groupBy("actor_id", "user_name").agg(F.count("*").alias("occurrences"))


def body_word_count(activities: DataFrame) -> DataFrame:
    """``(word, occurrences)`` over the bodies of distinct activities, JVM split rules."""
    bodies = activities.select("id", "body").distinct().where(F.col("body").isNotNull())
    tokens = bodies.select(F.explode(split_tokens(F.col("body"), " ")).alias("token"))
    return word_count(tokens)


def activity_report(activities: DataFrame) -> DataFrame:
    """Four ranked sections in one frame: ``(section, rank, item, label, occurrences)``.

    The source is scanned once per section; sections are tiny top-k results, so the
    union is a handful of rows.
    """
    mentions = top_mentions(activities).select(
        F.lit("top_mentions").alias("section"), "rank", F.col("user_name").alias("item"),
        F.lit(None).cast("string").alias("label"), "occurrences",
    )
    rare = rarest_hashtags(activities).select(
        F.lit("rarest_hashtags").alias("section"), "rank", F.col("tag").alias("item"),
        F.lit(None).cast("string").alias("label"), "occurrences",
    )
    langs = top_languages(activities).select(
        F.lit("top_languages").alias("section"), "rank",
        F.concat(F.lit("["), F.array_join(F.col("languages"), ","), F.lit("]")).alias("item"),
        F.lit(None).cast("string").alias("label"), "occurrences",
    )
    users = top_users(activities).select(
        F.lit("top_users").alias("section"), "rank", F.col("id").alias("item"),
        F.col("user_name").alias("label"), F.col("tweets").alias("occurrences"),
    )
    return mentions.unionByName(rare).unionByName(langs).unionByName(users)


def trending_hashtags(activities: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """``(day, rank, tag, uses, previous_uses)``: tags whose daily use rose most.

    The rise is a day's uses less the daily average of the ``days`` before it, compared in
    whole numbers (uses x days - previous uses).  Uses are counted by day and tag first, so a
    tag's window holds one row for each day.
    """
    once = distinct_activities(activities.select("id", "postedTime", "twitter_entities"))
    used = hashtag_texts(once, keep=["postedTime"])
    daily = used.groupBy(utc_day(F.col("postedTime")).alias("day"), "tag").agg(F.count("*").alias("uses"))
    week = Window.partitionBy("tag").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    rising = daily.withColumn("previous_uses", F.coalesce(F.sum("uses").over(week), F.lit(0)))
    rise = F.col("uses") * days - F.col("previous_uses")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(rise.desc(), "tag"))
    return rising.withColumn("rank", rank).where(F.col("rank") <= k).select("day", "rank", "tag", "uses", "previous_uses")


TRENDING_HASHTAGS_SQL = """
WITH once AS (SELECT DISTINCT * FROM activities),
     daily AS (SELECT CAST(postedTime AS DATE) AS day, h.text AS tag, count(*) AS uses
               FROM (SELECT postedTime, unnest(twitter_entities.hashtags) AS h FROM once) WHERE h.text IS NOT NULL GROUP BY 1, 2),
     rising AS (SELECT a.day, a.tag, any_value(a.uses) AS uses, CAST(coalesce(sum(b.uses), 0) AS BIGINT) AS previous_uses
                FROM daily a LEFT JOIN daily b ON b.tag = a.tag AND b.day < a.day AND b.day >= a.day - 7 GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY uses * 7 - previous_uses DESC, tag) AS INTEGER) AS rank,
       tag, uses, previous_uses
FROM rising QUALIFY rank <= 10
"""


# Equivalent SQL (DuckDB dialect), used by the tests, for the counts above, over a view named ``activities``.
MENTION_COUNTS_SQL = """
SELECT m.name AS user_name, count(*) AS occurrences
FROM (SELECT unnest("object".twitter_entities.user_mentions) AS m FROM activities)
WHERE m.name IS NOT NULL
GROUP BY 1
"""

HASHTAG_COUNTS_SQL = """
SELECT h.text AS tag, count(*) AS occurrences
FROM (SELECT unnest(twitter_entities.hashtags) AS h FROM activities)
WHERE h.text IS NOT NULL
GROUP BY 1
"""

LANGUAGE_COUNTS_SQL = """
SELECT actor.languages AS languages, count(*) AS occurrences
FROM activities WHERE actor.languages IS NOT NULL
GROUP BY 1
"""

USER_ACTIVITY_COUNTS_SQL = """
SELECT actor.id AS id,
       arg_min(actor.displayName, (postedTime, id, actor.displayName)) AS user_name,
       count(*) AS tweets
FROM activities WHERE actor.displayName IS NOT NULL
GROUP BY 1
"""

TOP_MENTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, user_name) AS INTEGER) AS rank, user_name, occurrences
FROM ({MENTION_COUNTS_SQL}) ORDER BY occurrences DESC, user_name LIMIT 10
"""

RAREST_HASHTAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occurrences, tag) AS INTEGER) AS rank, tag, occurrences
FROM ({HASHTAG_COUNTS_SQL}) ORDER BY occurrences, tag LIMIT 20
"""

TOP_HASHTAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, tag) AS INTEGER) AS rank, tag, occurrences
FROM ({HASHTAG_COUNTS_SQL}) ORDER BY occurrences DESC, tag LIMIT 10
"""

TOP_LANGUAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, languages) AS INTEGER) AS rank, languages, occurrences
FROM ({LANGUAGE_COUNTS_SQL}) ORDER BY occurrences DESC, languages LIMIT 10
"""

TOP_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY tweets DESC, id NULLS LAST) AS INTEGER) AS rank, id, user_name, tweets
FROM ({USER_ACTIVITY_COUNTS_SQL}) ORDER BY tweets DESC, id NULLS LAST LIMIT 20
"""

HASHTAG_COUNTS_BY_LANGUAGE_SQL = """
SELECT languages, h.text AS tag, count(*) AS occurrences
FROM (SELECT actor.languages AS languages, unnest(twitter_entities.hashtags) AS h
      FROM activities WHERE actor.languages IS NOT NULL)
WHERE h.text IS NOT NULL
GROUP BY 1, 2
"""

MENTION_PAIRS_SQL = """
SELECT actor_id, m.name AS user_name, count(*) AS occurrences
FROM (SELECT actor_id, unnest(mentions) AS m
      FROM (SELECT id, any_value(actor.id) AS actor_id,
                   any_value("object".twitter_entities.user_mentions) AS mentions
            FROM activities GROUP BY id)
      WHERE actor_id IS NOT NULL)
WHERE m.name IS NOT NULL
GROUP BY 1, 2
"""

DISTINCT_ACTIVITIES_SQL = """
SELECT DISTINCT * FROM activities
"""

ACTIVITY_REPORT_SQL = f"""
SELECT 'top_mentions' AS section, rank, user_name AS item, CAST(NULL AS VARCHAR) AS label, occurrences
FROM ({TOP_MENTIONS_SQL})
UNION ALL
SELECT 'rarest_hashtags', rank, tag, NULL, occurrences FROM ({RAREST_HASHTAGS_SQL})
UNION ALL
SELECT 'top_languages', rank, '[' || array_to_string(languages, ',') || ']', NULL, occurrences FROM ({TOP_LANGUAGES_SQL})
UNION ALL
SELECT 'top_users', rank, id, user_name, tweets FROM ({TOP_USERS_SQL})
"""

ACCOUNT_ACTIVITY_SQL = """
SELECT actor.id AS actor_id, count(*) AS posts, min(postedTime) AS first_seen, max(postedTime) AS last_seen,
       arg_max(actor.displayName, (postedTime, id)) FILTER (WHERE actor.displayName IS NOT NULL) AS display_name
FROM (SELECT DISTINCT * FROM activities) WHERE actor.id IS NOT NULL GROUP BY 1
"""

HOURLY_HASHTAG_COUNTS_SQL = """
SELECT date_trunc('hour', postedTime) AS window_start, h.text AS tag, count(*) AS occurrences
FROM (SELECT postedTime, unnest(twitter_entities.hashtags) AS h FROM (SELECT DISTINCT * FROM activities))
WHERE h.text IS NOT NULL GROUP BY 1, 2
"""

"""Who is influential in the network of mentions, and how tightly its circles are knit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.activities import mention_names
from tallyworks.plans.storage import Workspace

DAMPING = 0.85
# The largest relative change of a score in the last round.
TOLERANCE = 1e-5


def mention_links(activities: DataFrame) -> DataFrame:
    """``(source, target)``: each display name and each name that it mentions, once."""
    named = activities.withColumn("source", F.col("actor.displayName")).where("source IS NOT NULL")
    return mention_names(named, keep=["source"]).select("source", F.col("user_name").alias("target")).distinct()


def mention_rank(activities: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``(user_name, mentioned_by, score)``: PageRank over the links of :func:`mention_links`.

    People who mention nobody spread their score evenly, as the damping does, so both only
    scale the solution of ``weight = 1 + damping x received``; it is solved by rounds of one join
    and one aggregation, and scaled to a sum of 1 at the end.
    """
    tables = Workspace(activities.sparkSession, "mention-rank")
    links = tables.keep(mention_links(activities), "links")
    out = links.groupBy(F.col("source").alias("user_name")).agg(F.count("*").alias("links_out"))
    into = links.groupBy(F.col("target").alias("user_name")).agg(F.count("*").alias("mentioned_by"))
    people = out.join(into, "user_name", "full").fillna(0, ["mentioned_by"])
    state = tables.keep(people.withColumns({"weight": F.lit(1.0), "change": F.lit(1.0)}), "round-0")
    step = 0
    while (state.agg(F.max("change")).first()[0] or 0) > tolerance:
        step += 1
        parts = state.select(F.col("user_name").alias("source"), (F.col("weight") / F.col("links_out")).alias("part"))
        received = links.join(parts, "source").groupBy(F.col("target").alias("user_name")).agg(F.sum("part").alias("received"))
        weight = 1 + damping * F.coalesce("received", F.lit(0.0))
        change = F.abs(weight - F.col("weight")) / weight
        renewed = state.join(received, "user_name", "left").select(
            "user_name", "links_out", "mentioned_by", weight.alias("weight"), change.alias("change")
        )
        state = tables.keep(renewed, f"round-{step}")
    total = state.agg(F.sum("weight")).first()[0]
    return state.select("user_name", "mentioned_by", (F.col("weight") / F.lit(total)).alias("score"))


def mention_circles(activities: DataFrame) -> DataFrame:
    """``(user_name, contacts, triangles, closeness)``: how many of each person's contacts are in contact.

    Each contact is listed only with the person who has fewer of them, so nobody's list is
    longer than the square root of twice the number of contacts, however well known they are.  Whoever is on
    the lists of two people in contact closes a triangle with them, and each triangle is found
    once.
    """
    tables = Workspace(activities.sparkSession, "mention-circles")
    links = mention_links(activities).where("source <> target")
    contacts = links.select(F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")).distinct()
    contacts = tables.keep(contacts, "contacts")
    ends = contacts.select(F.explode(F.array("a", "b")).alias("user_name"))
    people = tables.keep(ends.groupBy("user_name").agg(F.count("*").alias("contacts")), "people")

    of_a, of_b = (people.select(F.col("user_name").alias(end), F.struct("contacts", F.col("user_name").alias("name")).alias(f"as_{end}")) for end in "ab")
    ranked = contacts.join(of_a, "a").join(of_b, "b")
    lower, higher = F.least("as_a", "as_b")["name"], F.greatest("as_a", "as_b")["name"]
    listed = tables.keep(ranked.select(lower.alias("one"), higher.alias("other")), "listed")
    lists = tables.keep(listed.groupBy("one").agg(F.collect_list("other").alias("known")), "lists")
    closed = (
        listed.join(lists, "one")
        .join(lists.select(F.col("one").alias("other"), F.col("known").alias("known_too")), "other")
        .select("one", "other", F.array_intersect("known", "known_too").alias("third"))
        .where(F.size("third") > 0)
    )
    shares = closed.select(
        F.explode(
            F.concat(
                F.array(*[F.struct(F.col(end).alias("user_name"), F.size("third").alias("triangles")) for end in ("one", "other")]),
                F.transform("third", lambda name: F.struct(name.alias("user_name"), F.lit(1).alias("triangles"))),
            )
        ).alias("share")
    )
    counted = shares.groupBy("share.user_name").agg(F.sum("share.triangles").alias("triangles"))
    pairs = F.col("contacts") * (F.col("contacts") - 1) / 2
    return people.join(counted, "user_name", "left").fillna(0, ["triangles"]).select(
        "user_name", "contacts", "triangles", F.when(F.col("contacts") > 1, F.col("triangles") / pairs).alias("closeness")
    )


# Equivalent SQL (DuckDB dialect), used by the tests, over a view named ``activities``.
MENTION_CIRCLES_SQL = """
WITH links AS (SELECT actor.displayName AS a, unnest(object.twitter_entities.user_mentions).name AS b FROM activities
               WHERE actor.displayName IS NOT NULL),
     both_ways AS (SELECT DISTINCT a, b FROM (SELECT a, b FROM links UNION ALL SELECT b, a FROM links) WHERE a <> b),
     people AS (SELECT a AS user_name, count(*) AS contacts FROM both_ways GROUP BY 1),
     closed AS (SELECT x.a AS user_name, count(*) AS triangles
                FROM both_ways x JOIN both_ways y ON y.a = x.a AND x.b < y.b JOIN both_ways z ON z.a = x.b AND z.b = y.b GROUP BY 1)
SELECT user_name, contacts, coalesce(triangles, 0) AS triangles,
       CASE WHEN contacts > 1 THEN coalesce(triangles, 0) / (contacts * (contacts - 1) / 2) END AS closeness
FROM people LEFT JOIN closed USING (user_name)
"""

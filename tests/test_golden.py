"""Hand-derived expected values for the integer rows, the keyed tally and the report."""
from tallyworks.operators import tally as T

# Five made-up rows of integers with hand-computed statistics.
NUMBER_LINES = ["12 -7 30 4", "5 5 10 3 2 2", "100", "-15 8 8 -2 61", "7 14 21 28 35 42 49"]


def _lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_no long, line string")


def test_keyed_tally_golden(spark):
    # Made-up tally records, including a missing count, a bad count and a blank-suffixed name.
    lines = ["1;otter;12", "2;heron;7", "3;otter;30", "4;badger;5", "5;heron;1",
             "6;badger;", "7;badger;x", "8;Otter ;9", "9;lynx"]
    fields = T.split_tally_fields(_lines(spark, lines))
    got = {r["name"]: (r["records"], r["total_kills"]) for r in T.keyed_tally(fields).collect()}
    assert got == {"otter": (2, 42), "heron": (2, 8), "badger": (1, 5), "Otter ": (1, 9)}
    counts = {r["name"]: r["records"] for r in T.count_by_name(_lines(spark, lines)).collect()}
    assert counts["badger"] == 2  # the line with 'x' counts, the one with an empty count does not
    rejected = {r["line_no"] for r in T.rejected_tally_lines(T.parse_tally_lines(_lines(spark, lines))).collect()}
    assert rejected == {5, 6, 8}


def test_generic_keyed_operators(spark):
    from tallyworks.operators.keyed import count_by_key, split_fields, sum_by_key

    # Made-up records; the last one has no count.
    lines = _lines(spark, ["1;otter;12", "2;heron;7", "3;otter;30", "4;lynx"])
    fields = split_fields(lines, ";", {"id": 0, "name": 1, "kills": 2})
    assert fields.columns == ["line_no", "id", "name", "kills"]
    counts = {r["name"]: r["n"] for r in count_by_key(fields, "name").collect()}
    sums = {r["name"]: r["total"] for r in sum_by_key(fields, "name", "kills").collect()}
    assert counts == {"otter": 2, "heron": 1, "lynx": 1}
    assert sums == {"otter": 42, "heron": 7, "lynx": None}


def test_project_nested(spark, sf0001):
    from tallyworks import catalog
    from tallyworks.operators.activities import project_nested

    df = project_nested(catalog.activities(spark, sf0001), "body", "actor.displayName", "twitter_entities.hashtags")
    assert df.columns == ["body", "displayName", "hashtags"]
    assert df.count() == catalog.activities(spark, sf0001).count()

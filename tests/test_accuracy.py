"""Clusterings measured against review labels; all rows are made up for the test."""

from linklens.operators import reviews


def grouping(spark, rows):
    return spark.createDataFrame(rows, "source_system_id string, together long")


def test_accuracy_of_groupings(spark):
    votes = [
        ("a", "b", "match"), ("b", "a", " MATCH"), ("a", "b", "no_match"), ("a", "c", "match"), ("c", "d", "no_match"),
        ("d", "e", "no_match"), ("e", "e", "match"), ("a", "e", "match"), ("a", "e", "no_match"), ("b", "x", "match"),
    ]
    table = spark.createDataFrame([(str(i), *v[:2], "r", v[2]) for i, v in enumerate(votes)], "review_id string, tid1 string, tid2 string, reviewer string, verdict string")
    groups = {
        # a and b share two clusters but count once; records under NULL are apart
        "twice": grouping(spark, [("a", 1), ("b", 1), ("a", 2), ("b", 2), ("c", None), ("d", None)]),
        "all": grouping(spark, [(t, 1) for t in "abcdex"]),
        "none": grouping(spark, []),
    }
    got = {r.clustering: tuple(r)[1:] for r in reviews.clustering_accuracy(table, groups).collect()}
    assert got == {
        "twice": (2, 2, 0, 2, 1.0, 0.5),
        "all": (4, 0, 2, 0, 4 / 6, 1.0),
        "none": (1, 3, 0, 2, 1.0, 0.25),
    }
    empty = reviews.clustering_accuracy(table.limit(0), groups).collect()
    assert sorted(map(tuple, empty)) == [(name, 0, 0, 0, 0, None, None) for name in ("all", "none", "twice")]

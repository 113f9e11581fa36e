"""Rankings and candidate searches that must cover every row."""
from linklens.operators.reviews import unordered
from linklens.plans import catalog
from linklens.sources.tables import read_inputs


def test_every_unreviewed_link_is_ranked(spark, sf001):
    reviews, edges = read_inputs(spark, sf001, "pair_reviews", "edges")
    links = unordered(edges.where("tid1 IS NOT NULL AND tid2 IS NOT NULL AND tid1 <> tid2")).select("tid_a", "tid_b").distinct()
    want = links.join(unordered(reviews).select("tid_a", "tid_b"), ["tid_a", "tid_b"], "left_anti").count()
    got = catalog.review_priority_ranking(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, want + 1))
    assert all(a["uncertainty"] >= b["uncertainty"] for a, b in zip(got, got[1:]))

"""Physical plan shapes: what a large run must not contain."""

import pytest

from linklens.plans import catalog

# Queries whose plans are checked; each reads only the columns it needs.
CHECKED = [
    "explain_pairs", "pair_confidence_scores", "cluster_top_values_table", "cluster_size_profile",
    "link_input_quality", "hub_records", "shared_value_hubs", "cross_cluster_links",
    "membership_coverage", "profile_change_merge", "threshold_calibration", "approx_frequent_values",
    "near_duplicate_profiles", "rule_field_agreement",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_no_cartesian_or_row_wise_python(spark, sf001, name):
    plan = _plan(getattr(catalog, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ExistingRDD"):
        assert bad not in plan, (name, bad)


def test_scoring_runs_as_one_arrow_step(spark, sf001):
    plan = _plan(catalog.explain_pairs(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(catalog.membership_conflicts(spark, sf001))
    assert "ReadSchema: struct<source_system_id:string,cluster_id:bigint>" in plan
    plan = _plan(catalog.hub_records(spark, sf001))
    assert "ReadSchema: struct<tid1:string,tid2:string>" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(catalog.cluster_lookup(spark, sf001))
    assert "PushedFilters: [IsNotNull(cluster_id), EqualTo(cluster_id" in plan

"""Named queries over a folder of input tables.

Each function takes a session and the folder holding the Parquet inputs
(``profiles``, ``edges``, ``membership``, ``profile_changes``, ``link_log``,
``pair_reviews``) and returns a DataFrame.  Jobs that must store a table write
under the session's shared checkpoint folder and return the stored result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklens.functions.normalize import email_local_part, keypad_digits, normalize_phone
from linklens.functions.rules import (
    DEFAULT_RULES,
    FUZZY_RULES,
    P2PE_RULE,
    PHONE_RULE,
    add_similarity_components,
    agreeing_fields,
    prepared_inputs,
    token_verdict,
)
from linklens.functions.similarity import confidence, edit_similarity
from linklens.operators import approx, changes, clusters, graph, linklog, paths, quality, reviews
from linklens.operators.duplicates import near_duplicates
from linklens.operators.erasure import erase_deleted_records
from linklens.operators.evidence import link_evidence
from linklens.operators.explain import EXPLAINED_COLUMNS, PUBLISHED_COLUMNS, judge_pairs, score_pairs
from linklens.operators.golden import golden_records
from linklens.operators.pairs import PAIR_COLUMNS, enrich_pairs
from linklens.operators.placement import add_placed, place_records
from linklens.operators.rowid import edge_row_ids
from linklens.operators.unsupervised import match_probabilities
from linklens.plans import jobs
from linklens.session import new_run_dir
from linklens.sources import store
from linklens.sources.buckets import BucketTable
from linklens.sources.tables import read_complete, read_inputs, read_table
from linklens.streaming import feeds
from linklens.streaming.assignment import ClusterAssignment, start_cluster_assignment


def _pairs(spark: SparkSession, base: str) -> DataFrame:
    profiles, edges = read_inputs(spark, base, "profiles", "edges")
    return enrich_pairs(edges, profiles)


def _explanations(spark: SparkSession, base: str) -> DataFrame:
    return jobs.stored_explanations(spark, base)


# ---------------------------------------------------------------- pipeline


def pair_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Store the pairs table (both ends' profiles) and return it."""
    profiles, edges = read_inputs(spark, base, "profiles", "edges")
    target = f"{new_run_dir(spark, 'pairs')}/pairs"
    jobs.store_pairs(profiles, edges, target)
    return store.read_stored(spark, target).select(*PAIR_COLUMNS)


def link_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Store pairs, then score the stored pairs into the explanations table."""
    profiles, edges, membership = read_inputs(spark, base, "profiles", "edges", "membership")
    run = new_run_dir(spark, "scoring")
    jobs.store_pairs(profiles, edges, f"{run}/pairs")
    jobs.score_stored_pairs(spark, f"{run}/pairs", membership, f"{run}/explanations")
    return store.read_stored(spark, f"{run}/explanations")


def link_explanations(spark: SparkSession, base: str) -> DataFrame:
    """One job from the raw inputs to the stored explanations table."""
    profiles, edges, membership = read_inputs(spark, base, "profiles", "edges", "membership")
    target = f"{new_run_dir(spark, 'explain')}/explanations"
    jobs.explain_links(profiles, edges, membership, target)
    return store.read_stored(spark, target)


def explain_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Five-line verdict per pair, without clusters."""
    return judge_pairs(_pairs(spark, base)).select(*EXPLAINED_COLUMNS)


def edge_row_id(spark: SparkSession, base: str) -> DataFrame:
    """Every link row with a unique id that does not depend on partitioning or file order."""
    return edge_row_ids(read_table(spark, base, "edges"))


DERBY_URL = "jdbc:derby:memory:linklens;create=true"


def _sql_table(spark: SparkSession, base: str) -> str:
    """A new SQL table that holds the published explanations."""
    table = f"EXPLANATIONS_{uuid.uuid4().hex[:10].upper()}"
    jobs.publish_explanations(_explanations(spark, base), f"{new_run_dir(spark, 'publish')}/by_cluster", DERBY_URL, table)
    return table


def explanation_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish explanations (SQL table plus the copy in cluster ranges); return what the SQL store holds."""
    return store.read_jdbc(spark, DERBY_URL, _sql_table(spark, base), split_by="cluster_id").select(*PUBLISHED_COLUMNS)


def _busiest_clusters(spark: SparkSession, base: str, n: int) -> list[int]:
    """The ``n`` clusters with most explanation rows (ties by id): lookup parameters."""
    top = (
        _explanations(spark, base)
        .where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("cluster_id").asc())
        .limit(n)
    )
    return [r["cluster_id"] for r in top.collect()]


def cluster_lookup(spark: SparkSession, base: str) -> DataFrame:
    """All published rows of the busiest cluster, from the files that hold it."""
    return jobs.lookup_clusters(spark, jobs.published_explanations(spark, base), _busiest_clusters(spark, base, 1))


def cluster_batch_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Published rows of the five busiest clusters, asked with repeats and an unknown id."""
    ids = _busiest_clusters(spark, base, 5)
    return jobs.lookup_clusters(spark, jobs.published_explanations(spark, base), ids + ids[:2] + [1])


def cluster_report_export(spark: SparkSession, base: str) -> DataFrame:
    """Every cluster's display report, written as JSON Lines and read back."""
    target = f"{new_run_dir(spark, 'reports')}/reports"
    jobs.export_cluster_reports(_explanations(spark, base), target)
    return jobs.read_cluster_reports(spark, target)


def cluster_report_from_sql(spark: SparkSession, base: str) -> DataFrame:
    """The display report of the busiest cluster, its rows picked out by the SQL store."""
    busiest = _busiest_clusters(spark, base, 1)
    return jobs.cluster_report_from_sql(spark, busiest[0] if busiest else 0, DERBY_URL, _sql_table(spark, base))


# ---------------------------------------------------------------- field functions


def phone_normalization(spark: SparkSession, base: str) -> DataFrame:
    """Every profile phone normalised the way the phone rule compares phones."""
    p = read_table(spark, base, "profiles")
    return p.select("source_system_id", "phone_number", normalize_phone(F.col("phone_number")).alias("phone_norm"))


def keypad_digits_query(spark: SparkSession, base: str) -> DataFrame:
    """Every profile phone with letters replaced by their keypad digits."""
    p = read_table(spark, base, "profiles")
    return p.select("source_system_id", "phone_number", keypad_digits(F.col("phone_number")).alias("phone_keypad"))


def email_local_parts(spark: SparkSession, base: str) -> DataFrame:
    """Every profile email cut to the part before the first '@'."""
    p = read_table(spark, base, "profiles")
    return p.select("source_system_id", "email_id", email_local_part(F.col("email_id")).alias("email_local"))


def _components(spark: SparkSession, base: str) -> DataFrame:
    return add_similarity_components(_pairs(spark, base), FUZZY_RULES, gate="null")


def pair_edit_distances(spark: SparkSession, base: str) -> DataFrame:
    """Edit distance of name, email local part, normalised phone and address per pair."""
    pairs = _pairs(spark, base)
    cols = []
    for r in FUZZY_RULES:
        a, b = prepared_inputs(r, "null")
        cols.append(F.levenshtein(a, b).alias(f"{r.field}_distance"))
    return pairs.select("tid1", "tid2", *cols)


def pair_edit_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Length-scaled edit similarity (0-100) of the four compared fields per pair."""
    pairs = _pairs(spark, base)
    cols = []
    for r in FUZZY_RULES:
        a, b = prepared_inputs(r, "null")
        cols.append(edit_similarity(a, b).alias(f"{r.field}_edit"))
    return pairs.select("tid1", "tid2", *cols)


def pair_token_set_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Token-set similarity (0-100) of the four compared fields per pair."""
    c = _components(spark, base)
    return c.select("tid1", "tid2", *[F.col(f"{r.field}_token_set") for r in FUZZY_RULES])


def pair_partial_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Best-window partial similarity (0-100) of the four compared fields per pair."""
    c = _components(spark, base)
    return c.select("tid1", "tid2", *[F.col(f"{r.field}_partial") for r in FUZZY_RULES])


def pair_confidence_scores(spark: SparkSession, base: str) -> DataFrame:
    """Blended confidence score of each fuzzy field per pair: what the rules compare."""
    return score_pairs(_pairs(spark, base)).select("tid1", "tid2", *[f"{r.field}_score" for r in FUZZY_RULES])


def pair_phone_confidence(spark: SparkSession, base: str) -> DataFrame:
    """Confidence of the two normalised phones of every pair that has both phones."""
    pairs = _pairs(spark, base).where(F.col("phone1").isNotNull() & F.col("phone2").isNotNull())
    c = add_similarity_components(pairs, (PHONE_RULE,), gate="null", keep_inputs=True)
    score = confidence(F.col("phone_token_set"), F.col("phone_partial"), F.col("phone_edit"))
    return c.select(
        "tid1", "tid2", "phone1", "phone2",
        F.col("_phone_a").alias("phone1_norm"), F.col("_phone_b").alias("phone2_norm"), score.alias("phone_score"),
    )


def _verdicts(spark: SparkSession, base: str) -> DataFrame:
    return judge_pairs(_pairs(spark, base))


def name_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Name score and verdict per pair."""
    return _verdicts(spark, base).select("tid1", "tid2", "name_score", "name_verdict")


def email_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Email (local part) score and verdict per pair."""
    return _verdicts(spark, base).select("tid1", "tid2", "email_score", "email_verdict")


def p2pe_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Payment-token verdict per pair."""
    return _pairs(spark, base).select("tid1", "tid2", token_verdict(P2PE_RULE).alias("p2pe_verdict"))


def phone_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Phone score and verdict per pair."""
    return _verdicts(spark, base).select("tid1", "tid2", "phone_score", "phone_verdict")


def address_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Address score and verdict per pair."""
    return _verdicts(spark, base).select("tid1", "tid2", "address_score", "address_verdict")


def field_match_rates(spark: SparkSession, base: str) -> DataFrame:
    """How often each field's verdict takes each label, over all pairs."""
    judged = _verdicts(spark, base)
    long = judged.select(
        F.inline(F.array(*[F.struct(F.lit(r.field).alias("field"), F.col(f"{r.field}_verdict").alias("label")) for r in DEFAULT_RULES]))
    )
    counts = long.groupBy("field", "label").agg(F.count(F.lit(1)).alias("pairs"))
    totals = counts.groupBy("field").agg(F.sum("pairs").alias("_total"))
    return counts.join(totals, "field").select(
        "field", "label", "pairs", (F.col("pairs").cast("double") / F.col("_total").cast("double")).alias("share")
    )


# ---------------------------------------------------------------- cluster reports


def cluster_edge_list(spark: SparkSession, base: str) -> DataFrame:
    """Every cluster's links with their explanation, direction and repeats kept."""
    return clusters.edge_list(_explanations(spark, base))


def cluster_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """Both ends of every cluster link, stacked, for node profiling."""
    return clusters.endpoints(_explanations(spark, base))


def cluster_nodes(spark: SparkSession, base: str) -> DataFrame:
    """One profile per distinct record reached by each cluster's links."""
    return clusters.nodes(clusters.endpoints(_explanations(spark, base)))


def cluster_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per cluster, how many records carry each raw name, phone and email."""
    return clusters.value_counts(cluster_nodes(spark, base))


def cluster_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Distinct record ids at either end of each cluster's links."""
    return clusters.vertices(_explanations(spark, base))


def cluster_undirected_edges(spark: SparkSession, base: str) -> DataFrame:
    """Each cluster's repeated and reversed links merged into undirected edges."""
    return clusters.undirected_edges(_explanations(spark, base))


def cluster_top_names(spark: SparkSession, base: str) -> DataFrame:
    """Three most frequent raw names per cluster."""
    return clusters.top_values_of(cluster_value_counts(spark, base), "name")


def cluster_top_phones(spark: SparkSession, base: str) -> DataFrame:
    """Three most frequent raw phones per cluster."""
    return clusters.top_values_of(cluster_value_counts(spark, base), "phone")


def cluster_top_emails(spark: SparkSession, base: str) -> DataFrame:
    """Three most frequent raw emails per cluster."""
    return clusters.top_values_of(cluster_value_counts(spark, base), "email")


def cluster_top_values_table(spark: SparkSession, base: str) -> DataFrame:
    """Top names, phones and emails side by side, three display rows per cluster."""
    ex = _explanations(spark, base)
    counts = clusters.value_counts(clusters.nodes(clusters.endpoints(ex)))
    return clusters.top_values_table(ex, counts)


def node_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Display summary of every cluster record."""
    ex = _explanations(spark, base)
    return clusters.node_summaries(clusters.vertices(ex), clusters.nodes(clusters.endpoints(ex)))


def node_labels(spark: SparkSession, base: str) -> DataFrame:
    """Short display label (last three characters of the id) of every cluster record."""
    return clusters.node_labels(cluster_vertices(spark, base))


def cluster_verdict_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per cluster, how many links agree on each field."""
    return clusters.verdict_summary(_explanations(spark, base))


def cluster_size_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per cluster: members, links, reached records, distinct edges, outsiders."""
    membership = read_table(spark, base, "membership")
    return clusters.size_profile(membership, _explanations(spark, base))


def unlinked_members(spark: SparkSession, base: str) -> DataFrame:
    """Assigned records that no link of their cluster reaches."""
    profiles, membership = read_inputs(spark, base, "profiles", "membership")
    return clusters.unlinked_members(membership, _explanations(spark, base), profiles)


def multi_cluster_records(spark: SparkSession, base: str) -> DataFrame:
    """Records that appear under two or more clusters."""
    membership = read_table(spark, base, "membership")
    return clusters.multi_cluster_records(membership, _explanations(spark, base))


def explanation_patterns(spark: SparkSession, base: str) -> DataFrame:
    """How often each explanation occurs, per cluster and overall."""
    ex = _explanations(spark, base)
    per_cluster = ex.groupBy("cluster_id", "explanation").agg(F.count(F.lit(1)).alias("links")).select(
        F.lit("cluster").alias("scope"), "cluster_id", "explanation", "links"
    )
    overall = ex.groupBy("explanation").agg(F.count(F.lit(1)).alias("links")).select(
        F.lit("all").alias("scope"), F.lit(None).cast("bigint").alias("cluster_id"), "explanation", "links"
    )
    return per_cluster.unionByName(overall)


# Verdicts of the four identifying fields that make a link weak when none agrees.
WEAK_LINES = ["Name Do Not Match", "Email Do Not Match", "P2PE Not Matching", "Phone Do Not Match"]


def weak_links(spark: SparkSession, base: str) -> DataFrame:
    """Clustered links on which no identifying field agrees: a review queue."""
    ex = _explanations(spark, base).where(F.col("cluster_id").isNotNull())
    lines = F.split(F.col("explanation"), "\n")
    weak = None
    for i, label in enumerate(WEAK_LINES):
        cond = lines.getItem(i) == F.lit(label)
        weak = cond if weak is None else weak & cond
    return ex.where(weak).select("cluster_id", "tid1", "tid2", "explanation")


def cross_cluster_links(spark: SparkSession, base: str) -> DataFrame:
    """Links whose ends sit in different clusters, or whose target has none."""
    edges, membership = read_inputs(spark, base, "edges", "membership")
    return quality.cross_cluster_links(edges, membership)


def hub_records(spark: SparkSession, base: str) -> DataFrame:
    """The 100 records with most emitted links."""
    edges, profiles = read_inputs(spark, base, "edges", "profiles")
    return quality.hub_records(edges, profiles)


def shared_value_hubs(spark: SparkSession, base: str) -> DataFrame:
    """Emails, phones and tokens carried by records of many clusters."""
    profiles, membership = read_inputs(spark, base, "profiles", "membership")
    return quality.shared_value_hubs(profiles, membership)


def profile_field_quality(spark: SparkSession, base: str) -> DataFrame:
    """Completeness and oddity counts per profile attribute."""
    return quality.profile_field_quality(read_table(spark, base, "profiles"))


def duplicate_profile_keys(spark: SparkSession, base: str) -> DataFrame:
    """Record ids with several profile rows, which multiply their links."""
    profiles, edges = read_inputs(spark, base, "profiles", "edges")
    return quality.duplicate_profile_keys(profiles, edges)


def link_input_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts of repeated, reversed, dangling and cross-cluster link rows."""
    edges, profiles, membership = read_inputs(spark, base, "edges", "profiles", "membership")
    return quality.link_input_quality(edges, profiles, membership)


def membership_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Records assigned to more than one cluster."""
    return quality.membership_conflicts(read_table(spark, base, "membership"))


def membership_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Profiles without a cluster and assignments without a profile."""
    profiles, membership = read_inputs(spark, base, "profiles", "membership")
    return quality.membership_coverage(profiles, membership)


# ---------------------------------------------------------------- graph


def connected_components(spark: SparkSession, base: str) -> DataFrame:
    """Clusters recomputed from the links alone: connected components."""
    profiles, edges = read_inputs(spark, base, "profiles", "edges")
    return graph.record_components(profiles, edges)


def cluster_component_consistency(spark: SparkSession, base: str) -> DataFrame:
    """How many link-graph components each assigned cluster spans."""
    profiles, edges, membership = read_inputs(spark, base, "profiles", "edges", "membership")
    return graph.component_consistency(membership, graph.record_components(profiles, edges))


def cluster_split_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Clusters whose members are not connected by in-cluster links."""
    membership, edges = read_inputs(spark, base, "membership", "edges")
    return paths.split_clusters(membership, edges)


def cluster_star_centres(spark: SparkSession, base: str) -> DataFrame:
    """Each cluster's most connected record and whether the cluster is a star."""
    ex = _explanations(spark, base)
    return graph.star_centres(clusters.undirected_edges(ex), clusters.vertices(ex))


def cluster_link_chains(spark: SparkSession, base: str) -> DataFrame:
    """The strongest chain of links from each cluster's centre to every other record."""
    ex = _explanations(spark, base)
    edges, vertices = clusters.link_strengths(ex), clusters.vertices(ex)
    return paths.strongest_chains(graph.star_centres(edges, vertices), vertices, edges)


def cluster_bridge_links(spark: SparkSession, base: str) -> DataFrame:
    """Links that alone hold a cluster together, with their evidence and what would split off."""
    return paths.bridge_links(clusters.link_strengths(_explanations(spark, base)))


def cluster_diameters(spark: SparkSession, base: str) -> DataFrame:
    """Longest shortest path inside each cluster's link graph."""
    ex = _explanations(spark, base)
    return paths.diameters(clusters.vertices(ex), clusters.undirected_edges(ex))


def cluster_repair(spark: SparkSession, base: str) -> DataFrame:
    """Clusters rebuilt from links on which two identifying fields agree, keeping existing ids where possible."""
    profiles, edges, membership = read_inputs(spark, base, "profiles", "edges", "membership")
    ids = profiles.select("source_system_id").unionByName(membership.select("source_system_id")).unionByName(
        edges.select(F.explode(F.array("tid1", "tid2")).alias("source_system_id"))
    )
    supported = _explanations(spark, base).where(agreeing_fields(F.col("explanation")) >= 2).select("tid1", "tid2")
    return graph.repaired_clusters(ids, supported, membership)


def new_record_placement(spark: SparkSession, base: str) -> DataFrame:
    """Records without a cluster, after the change feed, placed into the cluster they match and added to the stored membership."""
    membership = read_table(spark, base, "membership")
    run = new_run_dir(spark, "placement")
    store.write_table(place_records(profile_change_merge(spark, base), membership), f"{run}/placements")
    placements = store.read_stored(spark, f"{run}/placements")
    table = BucketTable(spark, f"{run}/membership", membership.schema, "source_system_id")
    table.replace(membership)
    add_placed(table, placements)
    return placements


def cluster_golden_records(spark: SparkSession, base: str) -> DataFrame:
    """One best customer record per cluster, voted by its members' profiles."""
    return golden_records(*read_inputs(spark, base, "membership", "profiles"))


def unsupervised_link_probability(spark: SparkSession, base: str) -> DataFrame:
    """How likely each explained link is a true match, estimated without reviews."""
    target = f"{new_run_dir(spark, 'explained')}/explained"
    store.write_table(judge_pairs(_pairs(spark, base)).select("tid1", "tid2", "explanation"), target)
    return match_probabilities(store.read_stored(spark, target))


# ---------------------------------------------------------------- change feed and link log


def link_evidence_at_decision(spark: SparkSession, base: str) -> DataFrame:
    """Every logged decision explained with the profile values that held when it was made."""
    return link_evidence(*read_inputs(spark, base, "link_log", "profiles", "profile_changes"))


def profile_change_merge(spark: SparkSession, base: str) -> DataFrame:
    """Profiles after merging the change feed into the stored table."""
    profiles, feed = read_inputs(spark, base, "profiles", "profile_changes")
    table = feeds.profile_table(profiles, feed, f"{new_run_dir(spark, 'profiles')}/profiles")
    feeds.upsert_profiles(table, feed)
    return changes.present_profiles(table.read())


def profile_history(spark: SparkSession, base: str) -> DataFrame:
    """Versioned history of every changed record with validity intervals."""
    return changes.profile_history(read_table(spark, base, "profile_changes"))


def incremental_explanation_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Stored explanations brought up to date, rescoring only touched links."""
    profiles, edges, membership, feed = read_inputs(spark, base, "profiles", "edges", "membership", "profile_changes")
    stored = _explanations(spark, base)
    table = BucketTable(spark, f"{new_run_dir(spark, 'refresh')}/explanations", stored.schema, "tid1")
    table.replace(stored)
    ends = changes.flag_changed_ends(edges.select("tid1", "tid2"), feed).where("_touched")
    touched = table.buckets_of(ends)
    table.replace(changes.refresh_explanations(table.read(touched), edges, profiles, membership, feed), touched)
    return table.read()


ERASED_TABLES = {
    "profiles": "source_system_id", "edges": "tid1", "membership": "source_system_id",
    "profile_changes": "source_system_id", "link_log": "tid1", "pair_reviews": "tid1",
}


def customer_erasure(spark: SparkSession, base: str) -> DataFrame:
    """Erase records deleted at their source from a stored copy of every table and of the explanations; report what went."""
    run = new_run_dir(spark, "erasure")
    rows = {name: read_complete(spark, base, name) for name in ERASED_TABLES}
    explanations = jobs.link_explanations(*read_inputs(spark, base, *jobs.LINK_INPUTS))
    tables = {}
    for name, df, key in [*((n, rows[n], k) for n, k in ERASED_TABLES.items()), ("explanations", explanations, "tid1")]:
        tables[name] = BucketTable(spark, f"{run}/{name}", df.schema, key)
        tables[name].replace(df)
    erase_deleted_records(tables, f"{run}/report")
    return store.read_stored(spark, f"{run}/report", "parquet")


def cluster_change_impact(spark: SparkSession, base: str) -> DataFrame:
    """Clusters touched by the change feed and their links needing rescoring."""
    membership, feed = read_inputs(spark, base, "membership", "profile_changes")
    out = changes.change_impact(_explanations(spark, base), membership, feed)
    return out.where(F.col("cluster_id").isNotNull())


def link_explanation_diff(spark: SparkSession, base: str) -> DataFrame:
    """Links whose explanations change when the change feed is applied."""
    profiles, edges, feed = read_inputs(spark, base, "profiles", "edges", "profile_changes")
    return changes.explanation_diff(edges, profiles, feed)


def link_log_current_links(spark: SparkSession, base: str) -> DataFrame:
    """The links currently in force according to the decision log."""
    return linklog.current_links(read_table(spark, base, "link_log"))


# ---------------------------------------------------------------- reviews


def review_label_consolidation(spark: SparkSession, base: str) -> DataFrame:
    """One majority label per reviewed record pair."""
    return reviews.consolidate(read_table(spark, base, "pair_reviews"))


def clustering_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Assigned clusters, link components and repaired clusters measured against the review labels."""
    r, membership = read_inputs(spark, base, "pair_reviews", "membership")
    return reviews.clustering_accuracy(r, {
        "assigned": membership.withColumnRenamed("cluster_id", "together"),
        "components": connected_components(spark, base).withColumnRenamed("component", "together"),
        "repaired": cluster_repair(spark, base).withColumnRenamed("component", "together"),
    })


def reviewer_agreement(spark: SparkSession, base: str) -> DataFrame:
    """How often each reviewer agrees with the majority label."""
    return reviews.reviewer_agreement(read_table(spark, base, "pair_reviews"))


def rule_vs_review_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts of each field verdict against review labels."""
    r, profiles = read_inputs(spark, base, "pair_reviews", "profiles")
    return reviews.rule_vs_review(r, profiles)


def threshold_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Best integer threshold per field against review labels, beside the fixed one."""
    r, profiles = read_inputs(spark, base, "pair_reviews", "profiles")
    return reviews.threshold_calibration(r, profiles)


def learned_match_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold match probabilities from a model over the field scores."""
    r, profiles = read_inputs(spark, base, "pair_reviews", "profiles")
    return reviews.learned_match_classifier(r, profiles)


def review_priority_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Unreviewed links ranked by how unsure the learned model is about them."""
    r, profiles, edges = read_inputs(spark, base, "pair_reviews", "profiles", "edges")
    return reviews.review_priority(r, profiles, edges)


# ---------------------------------------------------------------- approximate summaries


def approx_cluster_distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct names, phones and emails per cluster."""
    return approx.cluster_distinct_values(cluster_nodes(spark, base))


def approx_frequent_values(spark: SparkSession, base: str) -> DataFrame:
    """Heavy-hitter values of every profile attribute with their counts."""
    return approx.frequent_values(read_table(spark, base, "profiles"))


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate deciles of each field's confidence score."""
    return approx.score_quantiles(score_pairs(_pairs(spark, base)))


# ---------------------------------------------------------------- streams


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    run = new_run_dir(spark, label)
    return f"{run}/out", f"{run}/checkpoint"


def stream_change_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The change feed streamed once, each change_id kept once."""
    target, checkpoint = _stream_dirs(spark, "change-dedup")
    feeds.start_change_dedup(feeds.read_feed(spark, base, "profile_changes"), target, checkpoint).awaitTermination()
    return feeds.read_batches(spark, target)


def stream_profile_upserts(spark: SparkSession, base: str) -> DataFrame:
    """Profiles kept current by upserting the streamed change feed."""
    run = new_run_dir(spark, "upserts")
    table = feeds.profile_table(*read_inputs(spark, base, "profiles", "profile_changes"), f"{run}/profiles")
    feeds.start_profile_upserts(feeds.read_feed(spark, base, "profile_changes"), table, f"{run}/checkpoint").awaitTermination()
    return changes.present_profiles(table.read())


def stream_cluster_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of the links in force, kept current while the decision log arrives."""
    run = new_run_dir(spark, "assignment")
    decisions = feeds.read_feed(spark, base, "link_log")
    state = ClusterAssignment(spark, f"{run}/state", decisions.schema)
    start_cluster_assignment(decisions, state, f"{run}/checkpoint").awaitTermination()
    return state.current()


def stream_link_explanations(spark: SparkSession, base: str) -> DataFrame:
    """Each streamed link decision explained against current profiles and clusters."""
    profiles, membership = read_inputs(spark, base, "profiles", "membership")
    target, checkpoint = _stream_dirs(spark, "link-stream")
    feeds.start_link_explanations(
        feeds.read_feed(spark, base, "link_log"), profiles, membership, target, checkpoint
    ).awaitTermination()
    return feeds.read_batches(spark, target)


def stream_link_rate_windows(spark: SparkSession, base: str) -> DataFrame:
    """Hourly decision counts per rule and action; late decisions quarantined."""
    run = new_run_dir(spark, "rate-windows")
    feeds.start_rate_windows(
        feeds.read_feed(spark, base, "link_log"), f"{run}/partials", f"{run}/late", f"{run}/checkpoint"
    ).awaitTermination()
    return feeds.rate_windows(spark, f"{run}/partials")


def near_duplicate_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Unlinked profile pairs that share a blocking value and agree on name and another field."""
    profiles, edges, membership = read_inputs(spark, base, "profiles", "edges", "membership")
    return near_duplicates(profiles, edges, membership)


def rule_field_agreement(spark: SparkSession, base: str) -> DataFrame:
    """For links currently in force, how often each field verdict occurs per matcher rule."""
    log, profiles = read_inputs(spark, base, "link_log", "profiles")
    current = linklog.current_links(log)
    judged = judge_pairs(enrich_pairs(current.select("tid1", "tid2"), profiles))
    return linklog.rule_field_agreement(current, judged)

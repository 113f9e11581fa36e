-- Links whose ends sit in different clusters, or whose target has none.
WITH sets AS (
  SELECT source_system_id, list_sort(list(DISTINCT cluster_id)) AS clusters
  FROM membership WHERE cluster_id IS NOT NULL GROUP BY source_system_id
), j AS (
  SELECT e.tid1, e.tid2, s1.clusters AS cluster1, coalesce(s2.clusters, CAST([] AS BIGINT[])) AS cluster2
  FROM edges e JOIN sets s1 ON e.tid1 = s1.source_system_id LEFT JOIN sets s2 ON e.tid2 = s2.source_system_id
  WHERE e.tid1 IS NOT NULL AND e.tid2 IS NOT NULL AND e.tid1 <> e.tid2
)
SELECT *, CASE WHEN len(cluster2) = 0 THEN 'no_target_cluster'
               WHEN NOT list_has_any(cluster1, cluster2) THEN 'disjoint'
               ELSE 'overlap' END AS kind
FROM j WHERE cluster1 <> cluster2

-- Records assigned to two or more distinct clusters.
SELECT source_system_id, count(*) AS rows, count(DISTINCT cluster_id) AS clusters,
  list_sort(list(DISTINCT cluster_id) FILTER (WHERE cluster_id IS NOT NULL)) AS cluster_ids
FROM membership GROUP BY source_system_id HAVING count(DISTINCT cluster_id) >= 2

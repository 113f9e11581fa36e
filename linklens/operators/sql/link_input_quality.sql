-- Irregular link rows the explanation jobs must survive.
WITH sets AS (
  SELECT source_system_id, list(DISTINCT cluster_id) AS clusters
  FROM membership WHERE cluster_id IS NOT NULL GROUP BY source_system_id
), pids AS (SELECT DISTINCT source_system_id FROM profiles),
pairs AS (SELECT DISTINCT tid1, tid2 FROM edges WHERE tid1 IS NOT NULL AND tid2 IS NOT NULL),
f AS (
  SELECT e.*, s1.clusters AS c1, s2.clusters AS c2,
    EXISTS (SELECT 1 FROM pids WHERE pids.source_system_id = e.tid1) AS p1,
    EXISTS (SELECT 1 FROM pids WHERE pids.source_system_id = e.tid2) AS p2,
    EXISTS (SELECT 1 FROM pairs r WHERE r.tid1 = e.tid2 AND r.tid2 = e.tid1) AS rev
  FROM edges e LEFT JOIN sets s1 ON e.tid1 = s1.source_system_id LEFT JOIN sets s2 ON e.tid2 = s2.source_system_id
)
SELECT 'edges' AS "check", count(*) AS rows FROM f
UNION ALL SELECT 'repeated', (SELECT count(*) FROM edges) - (SELECT count(*) FROM (SELECT DISTINCT tid1, tid2 FROM edges))
UNION ALL SELECT 'reversed', count(*) FILTER (WHERE tid1 <> tid2 AND rev) FROM f
UNION ALL SELECT 'self_loop', count(*) FILTER (WHERE tid1 = tid2) FROM f
UNION ALL SELECT 'null_end', count(*) FILTER (WHERE tid1 IS NULL OR tid2 IS NULL) FROM f
UNION ALL SELECT 'no_source_profile', count(*) FILTER (WHERE tid1 IS NOT NULL AND NOT p1) FROM f
UNION ALL SELECT 'no_target_profile', count(*) FILTER (WHERE tid2 IS NOT NULL AND NOT p2) FROM f
UNION ALL SELECT 'no_cluster', count(*) FILTER (WHERE tid1 IS NOT NULL AND c1 IS NULL) FROM f
UNION ALL SELECT 'cross_cluster', count(*) FILTER (WHERE c1 IS NOT NULL AND c2 IS NOT NULL AND NOT list_has_any(c1, c2)) FROM f

-- Clusters the change feed touches and their links needing rescoring.
WITH pairs AS (
  SELECT e.tid1, e.tid2 FROM edges e
  LEFT JOIN profiles p1 ON e.tid1 = p1.source_system_id
  LEFT JOIN profiles p2 ON e.tid2 = p2.source_system_id
), crows AS (
  SELECT m.cluster_id, p.tid1, p.tid2 FROM pairs p JOIN membership m ON p.tid1 = m.source_system_id
  WHERE m.cluster_id IS NOT NULL
), ch AS (SELECT DISTINCT source_system_id FROM profile_changes),
members AS (
  SELECT cluster_id, count(DISTINCT source_system_id) AS changed_members FROM membership
  WHERE cluster_id IS NOT NULL AND source_system_id IN (SELECT source_system_id FROM ch) GROUP BY ALL
), links AS (
  SELECT cluster_id, count(*) AS affected_links FROM crows
  WHERE tid1 IN (SELECT source_system_id FROM ch) OR tid2 IN (SELECT source_system_id FROM ch) GROUP BY ALL
)
SELECT coalesce(m.cluster_id, l.cluster_id) AS cluster_id, coalesce(changed_members, 0) AS changed_members,
  coalesce(affected_links, 0) AS affected_links
FROM members m FULL JOIN links l ON m.cluster_id = l.cluster_id

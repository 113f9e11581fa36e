-- Assigned records that none of their cluster's links reaches.
WITH pairs AS (
  SELECT e.tid1, p1.name AS name1, p1.email_id AS email1, p1.phone_number AS phone1, p1.address AS address1, p1.p2pe AS p2pe1,
         e.tid2, p2.name AS name2, p2.email_id AS email2, p2.phone_number AS phone2, p2.address AS address2, p2.p2pe AS p2pe2
  FROM edges e
  LEFT JOIN profiles p1 ON e.tid1 = p1.source_system_id
  LEFT JOIN profiles p2 ON e.tid2 = p2.source_system_id
), crows AS (
  SELECT m.cluster_id, p.* FROM pairs p JOIN membership m ON p.tid1 = m.source_system_id
  WHERE m.cluster_id IS NOT NULL
), verts AS (
  SELECT DISTINCT cluster_id, tid FROM (SELECT cluster_id, tid1 AS tid FROM crows UNION ALL SELECT cluster_id, tid2 FROM crows)
  WHERE tid IS NOT NULL
)
SELECT DISTINCT m.cluster_id, m.source_system_id,
  EXISTS (SELECT 1 FROM profiles p WHERE p.source_system_id = m.source_system_id) AS has_profile
FROM membership m
WHERE m.cluster_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM verts v WHERE v.cluster_id = m.cluster_id AND v.tid = m.source_system_id)

-- Per cluster: members, links, records reached, distinct edges, outsiders.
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
), uedges AS (
  SELECT cluster_id, least(tid1, tid2) AS u, greatest(tid1, tid2) AS v, count(*) AS links FROM crows
  WHERE tid1 IS NOT NULL AND tid2 IS NOT NULL GROUP BY ALL
), assigned AS (
  SELECT DISTINCT cluster_id, source_system_id AS tid FROM membership WHERE cluster_id IS NOT NULL
), ids AS (
  SELECT cluster_id FROM assigned UNION SELECT cluster_id FROM crows
)
SELECT i.cluster_id,
  (SELECT count(*) FROM assigned a WHERE a.cluster_id = i.cluster_id) AS members,
  (SELECT count(*) FROM crows c WHERE c.cluster_id = i.cluster_id) AS links,
  (SELECT count(*) FROM verts v WHERE v.cluster_id = i.cluster_id) AS vertices,
  (SELECT count(*) FROM uedges e WHERE e.cluster_id = i.cluster_id) AS edges,
  (SELECT count(*) FROM verts v WHERE v.cluster_id = i.cluster_id
     AND NOT EXISTS (SELECT 1 FROM assigned a WHERE a.cluster_id = v.cluster_id AND a.tid = v.tid)) AS outsiders
FROM ids i

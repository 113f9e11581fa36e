-- Records that are a vertex of, or assigned to, two or more clusters.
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
), both_ AS (
  SELECT tid, cluster_id, max(a) AS a FROM (
    SELECT tid, cluster_id, 0 AS a FROM verts
    UNION ALL SELECT source_system_id, cluster_id, 1 FROM membership WHERE cluster_id IS NOT NULL)
  GROUP BY ALL
)
SELECT tid, count(*) AS clusters, list_sort(list(cluster_id)) AS cluster_ids, CAST(sum(a) AS BIGINT) AS assigned
FROM both_ GROUP BY tid HAVING count(*) >= 2

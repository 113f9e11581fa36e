-- Each cluster's links merged into distinct undirected edges.
WITH pairs AS (
  SELECT e.tid1, p1.name AS name1, p1.email_id AS email1, p1.phone_number AS phone1, p1.address AS address1, p1.p2pe AS p2pe1,
         e.tid2, p2.name AS name2, p2.email_id AS email2, p2.phone_number AS phone2, p2.address AS address2, p2.p2pe AS p2pe2
  FROM edges e
  LEFT JOIN profiles p1 ON e.tid1 = p1.source_system_id
  LEFT JOIN profiles p2 ON e.tid2 = p2.source_system_id
), crows AS (
  SELECT m.cluster_id, p.* FROM pairs p JOIN membership m ON p.tid1 = m.source_system_id
  WHERE m.cluster_id IS NOT NULL
), uedges AS (
  SELECT cluster_id, least(tid1, tid2) AS u, greatest(tid1, tid2) AS v, count(*) AS links FROM crows
  WHERE tid1 IS NOT NULL AND tid2 IS NOT NULL GROUP BY ALL
)
SELECT * FROM uedges

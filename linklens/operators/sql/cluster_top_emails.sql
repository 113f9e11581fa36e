-- Three most frequent raw emails per cluster.
WITH pairs AS (
  SELECT e.tid1, p1.name AS name1, p1.email_id AS email1, p1.phone_number AS phone1, p1.address AS address1, p1.p2pe AS p2pe1,
         e.tid2, p2.name AS name2, p2.email_id AS email2, p2.phone_number AS phone2, p2.address AS address2, p2.p2pe AS p2pe2
  FROM edges e
  LEFT JOIN profiles p1 ON e.tid1 = p1.source_system_id
  LEFT JOIN profiles p2 ON e.tid2 = p2.source_system_id
), crows AS (
  SELECT m.cluster_id, p.* FROM pairs p JOIN membership m ON p.tid1 = m.source_system_id
  WHERE m.cluster_id IS NOT NULL
), ends AS (
  SELECT cluster_id, 1 AS side, tid1 AS tid, name1 AS name, address1 AS address, phone1 AS phone, p2pe1 AS p2pe, email1 AS email FROM crows
  UNION ALL
  SELECT cluster_id, 2, tid2, name2, address2, phone2, p2pe2, email2 FROM crows
), nodes AS (
  SELECT cluster_id, tid, name, address, phone, p2pe, email FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, tid ORDER BY side, name NULLS LAST, address NULLS LAST,
           phone NULLS LAST, p2pe NULLS LAST, email NULLS LAST) AS rn
    FROM ends WHERE tid IS NOT NULL) WHERE rn = 1
), vcounts AS (
  SELECT cluster_id, field, value, count(*) AS count FROM (
    SELECT cluster_id, 'name' AS field, name AS value FROM nodes
    UNION ALL SELECT cluster_id, 'phone', phone FROM nodes
    UNION ALL SELECT cluster_id, 'email', email FROM nodes) WHERE value IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_id, field ORDER BY count DESC, value) AS rank FROM vcounts
)
SELECT cluster_id, CAST(rank AS INTEGER) AS rank, value AS email, count FROM ranked WHERE field = 'email' AND rank <= 3

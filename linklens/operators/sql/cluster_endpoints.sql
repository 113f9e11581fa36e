-- Both ends of every cluster link, stacked.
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
)
SELECT * FROM ends

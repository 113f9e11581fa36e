-- Both ends' profiles attached to every link row.
WITH pairs AS (
  SELECT e.tid1, p1.name AS name1, p1.email_id AS email1, p1.phone_number AS phone1, p1.address AS address1, p1.p2pe AS p2pe1,
         e.tid2, p2.name AS name2, p2.email_id AS email2, p2.phone_number AS phone2, p2.address AS address2, p2.p2pe AS p2pe2
  FROM edges e
  LEFT JOIN profiles p1 ON e.tid1 = p1.source_system_id
  LEFT JOIN profiles p2 ON e.tid2 = p2.source_system_id
)
SELECT * FROM pairs

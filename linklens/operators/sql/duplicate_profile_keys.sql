-- Record ids with several profile rows, their distinct images and their links.
WITH d AS (
  SELECT source_system_id, count(*) AS copies,
    count(DISTINCT struct_pack(name := name, email_id := email_id, phone_number := phone_number, address := address, p2pe := p2pe)) AS images
  FROM profiles GROUP BY source_system_id HAVING count(*) >= 2
)
SELECT d.*, (SELECT count(*) FROM edges e WHERE e.tid1 = d.source_system_id OR e.tid2 = d.source_system_id) AS links
FROM d

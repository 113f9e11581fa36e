-- The 100 records with most emitted links.
WITH ends AS (
  SELECT tid1 AS tid, 1 AS o, 0 AS i FROM edges WHERE tid1 IS NOT NULL
  UNION ALL SELECT tid2, 0, 1 FROM edges WHERE tid2 IS NOT NULL
), deg AS (
  SELECT tid, CAST(sum(o) AS BIGINT) AS out_links, CAST(sum(i) AS BIGINT) AS in_links FROM ends GROUP BY tid
)
SELECT CAST(row_number() OVER (ORDER BY out_links + in_links DESC, tid) AS INTEGER) AS rank, tid,
  out_links + in_links AS degree, out_links, in_links,
  EXISTS (SELECT 1 FROM profiles p WHERE p.source_system_id = deg.tid) AS has_profile
FROM deg ORDER BY degree DESC, tid LIMIT 100

-- Emails, phones and payment tokens carried by records of several clusters.
WITH vals AS (
  SELECT DISTINCT field, value, source_system_id FROM (
    SELECT 'email_id' AS field, email_id AS value, source_system_id FROM profiles
    UNION ALL SELECT 'phone_number', phone_number, source_system_id FROM profiles
    UNION ALL SELECT 'p2pe', p2pe, source_system_id FROM profiles)
  WHERE value IS NOT NULL AND value <> ''
), agg AS (
  SELECT v.field, v.value, count(DISTINCT v.source_system_id) AS records, count(DISTINCT m.cluster_id) AS clusters
  FROM vals v LEFT JOIN membership m ON v.source_system_id = m.source_system_id AND m.cluster_id IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY field ORDER BY clusters DESC, records DESC, value) AS rank
  FROM agg WHERE clusters >= 2
)
SELECT field, CAST(rank AS INTEGER) AS rank, value, clusters, records FROM ranked WHERE rank <= 50

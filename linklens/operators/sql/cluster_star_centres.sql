-- Each cluster's most connected record and whether every edge touches it.
WITH pairs AS (
  SELECT e.tid1, e.tid2 FROM edges e
  LEFT JOIN profiles p1 ON e.tid1 = p1.source_system_id
  LEFT JOIN profiles p2 ON e.tid2 = p2.source_system_id
), crows AS (
  SELECT m.cluster_id, p.tid1, p.tid2 FROM pairs p JOIN membership m ON p.tid1 = m.source_system_id
  WHERE m.cluster_id IS NOT NULL
), verts AS (
  SELECT DISTINCT cluster_id, tid FROM (SELECT cluster_id, tid1 AS tid FROM crows UNION ALL SELECT cluster_id, tid2 FROM crows)
  WHERE tid IS NOT NULL
), proper AS (
  SELECT DISTINCT cluster_id, least(tid1, tid2) AS u, greatest(tid1, tid2) AS v FROM crows
  WHERE tid1 IS NOT NULL AND tid2 IS NOT NULL AND tid1 <> tid2
), deg AS (
  SELECT cluster_id, tid, count(*) AS d FROM (SELECT cluster_id, u AS tid FROM proper UNION ALL SELECT cluster_id, v FROM proper)
  GROUP BY ALL
), best AS (
  SELECT cluster_id, tid AS centre, d AS centre_degree FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY d DESC, tid) AS rn FROM deg) WHERE rn = 1
)
SELECT b.cluster_id, b.centre, b.centre_degree,
  (SELECT count(*) FROM verts x WHERE x.cluster_id = b.cluster_id) AS vertices,
  NOT EXISTS (SELECT 1 FROM proper p WHERE p.cluster_id = b.cluster_id AND p.u <> b.centre AND p.v <> b.centre) AS is_star
FROM best b

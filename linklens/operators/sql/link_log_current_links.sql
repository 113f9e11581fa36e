-- Ordered pairs whose latest decision is a link.
WITH ev AS (SELECT DISTINCT * FROM link_log),
r AS (
  SELECT *, row_number() OVER (PARTITION BY tid1, tid2 ORDER BY logged_at DESC, log_id DESC) AS rn,
         count(*) OVER (PARTITION BY tid1, tid2) AS events
  FROM ev
)
SELECT tid1, tid2, logged_at AS linked_at, rule, score, events FROM r WHERE rn = 1 AND action = 'link'

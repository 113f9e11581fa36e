-- One majority label per unordered reviewed pair.
WITH v AS (
  SELECT least(tid1, tid2) AS tid_a, greatest(tid1, tid2) AS tid_b,
    lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) AS vote
  FROM pair_reviews
)
SELECT tid_a, tid_b, count(*) AS reviews,
  count(*) FILTER (WHERE vote = 'match') AS match_votes,
  count(*) FILTER (WHERE vote = 'no_match') AS no_match_votes,
  CASE WHEN count(*) FILTER (WHERE vote = 'match') > count(*) FILTER (WHERE vote = 'no_match') THEN 1
       WHEN count(*) FILTER (WHERE vote = 'match') < count(*) FILTER (WHERE vote = 'no_match') THEN 0 END AS label
FROM v GROUP BY tid_a, tid_b

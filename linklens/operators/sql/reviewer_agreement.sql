-- How often each reviewer agrees with the majority label.
WITH v AS (
  SELECT reviewer, least(tid1, tid2) AS tid_a, greatest(tid1, tid2) AS tid_b,
    CASE lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) WHEN 'match' THEN 1 WHEN 'no_match' THEN 0 END AS vote
  FROM pair_reviews
), lab AS (
  SELECT tid_a, tid_b,
    CASE WHEN count(*) FILTER (WHERE vote = 1) > count(*) FILTER (WHERE vote = 0) THEN 1
         WHEN count(*) FILTER (WHERE vote = 1) < count(*) FILTER (WHERE vote = 0) THEN 0 END AS label
  FROM v GROUP BY ALL
), j AS (SELECT v.reviewer, v.vote, l.label FROM v JOIN lab l USING (tid_a, tid_b) WHERE v.vote IS NOT NULL)
SELECT reviewer, count(*) AS votes, count(label) AS judged, count(*) FILTER (WHERE label = vote) AS agreed,
  CASE WHEN count(label) > 0 THEN (count(*) FILTER (WHERE label = vote)) / count(label) END AS agreement
FROM j GROUP BY reviewer

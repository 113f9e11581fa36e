-- Profiles after applying the change feed: latest commit per record wins.
WITH ev AS (SELECT DISTINCT * FROM profile_changes),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_system_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM ev)
  WHERE rn = 1
)
SELECT source_system_id, name, email_id, phone_number, address, p2pe FROM profiles p
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.source_system_id = p.source_system_id)
UNION ALL
SELECT source_system_id, name, email_id, phone_number, address, p2pe FROM last WHERE op <> 'D'

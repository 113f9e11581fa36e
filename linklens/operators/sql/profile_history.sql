-- Versioned history of every changed record with validity intervals.
WITH ev AS (SELECT DISTINCT * FROM profile_changes)
SELECT source_system_id,
  CAST(row_number() OVER w AS INTEGER) AS version, change_id, op, changed_at AS valid_from,
  lead(changed_at) OVER w AS valid_to,
  (lead(change_id) OVER w IS NULL AND op <> 'D') AS is_current,
  name, email_id, phone_number, address, p2pe
FROM ev WINDOW w AS (PARTITION BY source_system_id ORDER BY changed_at, change_id)

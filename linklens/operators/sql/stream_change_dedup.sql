-- The change feed with every redelivered copy removed.
SELECT DISTINCT change_id, source_system_id, op, changed_at, loaded_at, name, email_id, phone_number, address, p2pe
FROM profile_changes

-- Every profile email cut to the part before the first '@'.
SELECT source_system_id, email_id, split_part(email_id, '@', 1) AS email_local FROM profiles

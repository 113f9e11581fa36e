-- Profiles without a cluster, and assignments without a profile.
SELECT DISTINCT source_system_id, 'no_cluster' AS status FROM profiles p
WHERE NOT EXISTS (SELECT 1 FROM membership m WHERE m.source_system_id = p.source_system_id AND m.cluster_id IS NOT NULL)
UNION ALL
SELECT DISTINCT source_system_id, 'no_profile' FROM membership m
WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.source_system_id = m.source_system_id)

-- Every profile phone normalised: keypad letters to digits, only '+' and digits kept, country code.
WITH k AS (
  SELECT source_system_id, phone_number,
    regexp_replace(translate(upper(phone_number), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '22233344455566677778889999'),
                   '[^+\p{Nd}]', '', 'g') AS kept
  FROM profiles
)
SELECT source_system_id, phone_number,
  CASE WHEN kept LIKE '+%' THEN substr(kept, 2) ELSE '1' || kept END AS phone_norm
FROM k

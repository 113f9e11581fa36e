-- Every profile phone with letters replaced by their keypad digits.
SELECT source_system_id, phone_number,
  translate(upper(phone_number), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '22233344455566677778889999') AS phone_keypad
FROM profiles

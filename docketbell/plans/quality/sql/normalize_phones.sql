WITH parts AS (
    SELECT *, regexp_replace(regexp_extract(phone_number, '^[^A-Za-z]*'), '[^0-9]', '', 'g') AS digits,
        regexp_replace(phone_number, '^[^A-Za-z]*', '') AS note
    FROM phones
)
SELECT phone_id, party_id,
    CASE
        WHEN trim(phone_number, ' ') = '' THEN 'empty'
        WHEN regexp_full_match(digits, '0*') THEN 'placeholder'
        WHEN regexp_full_match(digits, '1?[2-9][0-9]{9}') THEN 'valid'
        ELSE 'malformed'
    END AS phone_status,
    CASE WHEN phone_status = 'valid' THEN '+1' || right(digits, 10) END AS e164,
    CASE WHEN phone_status = 'valid' THEN nullif(regexp_extract(note, '^([eE][xX][tT]|[xX])[. ]*([0-9]+)', 2), '') END
        AS extension
FROM parts

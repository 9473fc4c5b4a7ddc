WITH dialable AS (
    SELECT *, '+1' || right(digits, 10) AS e164, phone_type IN ('CELL', 'MOBILE') AS listed
    FROM (
        SELECT *, regexp_replace(regexp_extract(phone_number, '^[^A-Za-z]*'), '[^0-9]', '', 'g') AS digits FROM phones
    )
    WHERE regexp_full_match(digits, '1?[2-9][0-9]{9}')
)
SELECT party_id, e164, first(phone_id ORDER BY mobile DESC, phone_id) AS kept_phone_id, bool_or(mobile) AS is_mobile,
    count(*) AS entry_count, count(DISTINCT phone_number) AS format_count
FROM (SELECT *, upper(trim(phone_type, ' ')) IN ('CELL', 'MOBILE', 'CELL PHONE') AS mobile FROM dialable)
GROUP BY ALL

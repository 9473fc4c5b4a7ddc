WITH dialable AS (
    SELECT *, '+1' || right(digits, 10) AS e164, phone_type IN ('CELL', 'MOBILE') AS listed
    FROM (
        SELECT *, regexp_replace(regexp_extract(phone_number, '^[^A-Za-z]*'), '[^0-9]', '', 'g') AS digits FROM phones
    )
    WHERE regexp_full_match(digits, '1?[2-9][0-9]{9}')
)
SELECT e164, count(DISTINCT party_id) AS party_count, count(*) AS entry_count,
    count(DISTINCT upper(replace(trim(last_name, ' '), 'ß', 'SS'))) AS surname_count, min(party_id) AS first_party_id
FROM dialable JOIN parties USING (party_id)
GROUP BY ALL
HAVING party_count > 1

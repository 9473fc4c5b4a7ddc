WITH RECURSIVE dialable AS (
    SELECT *, '+1' || right(digits, 10) AS e164, phone_type IN ('CELL', 'MOBILE') AS listed
    FROM (
        SELECT *, regexp_replace(regexp_extract(phone_number, '^[^A-Za-z]*'), '[^0-9]', '', 'g') AS digits FROM phones
    )
    WHERE regexp_full_match(digits, '1?[2-9][0-9]{9}')
),
named AS (
    SELECT party_id, upper(regexp_replace(last_name || first_name, '[^A-Za-z]', '', 'g')) AS name
    FROM parties
    WHERE name NOT IN ('', 'LNUFNU')
),
holders AS (
    SELECT DISTINCT party_id, name, e164 FROM named JOIN dialable USING (party_id)
),
links AS (
    SELECT DISTINCT a.party_id AS here, b.party_id AS there FROM holders a JOIN holders b USING (name, e164)
),
reach (party_id, origin) AS (
    SELECT party_id, party_id FROM parties
    UNION
    SELECT there, origin FROM reach JOIN links ON here = party_id WHERE origin < there
),
grouped AS (
    SELECT party_id, min(origin) AS group_id FROM reach GROUP BY ALL
)
SELECT party_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped

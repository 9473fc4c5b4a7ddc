WITH named AS (
    SELECT party_id, upper(regexp_replace(last_name || first_name, '[^A-Za-z]', '', 'g')) AS name
    FROM parties
    WHERE name NOT IN ('', 'LNUFNU')
),
spellings AS (
    SELECT name, count(*) AS parties FROM named GROUP BY ALL
)
SELECT a.name AS name_a, b.name AS name_b, a.parties AS party_count_a, b.parties AS party_count_b
FROM spellings a JOIN spellings b ON a.name < b.name
WHERE abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) = 1

WITH tidy (party_id, f, l) AS (
    SELECT party_id,
        upper(replace(trim(regexp_replace(COLUMNS('_name$'), '[ \t\r\n\x{A0}]+', ' ', 'g'), ' '), 'ß', 'SS'))
    FROM parties
),
fields AS (
    SELECT party_id, if(f = '', strpos(l, ','), 0) AS comma,
        if(comma > 0, trim(substr(l, comma + 1), ' '), f) AS first_name,
        if(comma > 0, trim(substr(l, 1, comma - 1), ' '), l) AS last_name
    FROM tidy
),
parts AS (
    SELECT party_id, split_part(first_name, ' ', 1) AS given,
        array_to_string(string_split(first_name, ' ')[2:], ' ') AS middle,
        regexp_extract(last_name, ' (JR|SR|II|III|IV)\.?$', 1) AS ending,
        regexp_replace(last_name, '[, ]* (JR|SR|II|III|IV)\.?$', '') AS family
    FROM fields
)
SELECT party_id, nullif(nullif(given, ''), 'FNU') AS given_name, nullif(middle, '') AS middle_name,
    nullif(nullif(family, ''), 'LNU') AS surname, nullif(ending, '') AS suffix,
    given = 'FNU' OR family = 'LNU' AS placeholder
FROM parts

FROM parties
UNION ALL
SELECT (SELECT coalesce(max(party_id), 0) FROM parties) + row_number() OVER (ORDER BY first_name, last_name),
    first_name, last_name
FROM load_rows
WHERE target_table = 'parties' AND party_id IS NULL AND list_contains(omitted_columns, 'party_id')
    AND first_name IS NOT NULL AND last_name IS NOT NULL

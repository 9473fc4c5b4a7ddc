SELECT 'lookups' AS table_name, count(*) AS row_count FROM lookups
UNION ALL SELECT 'hearing_types', count(*) FROM hearing_types
UNION ALL SELECT 'parties', count(*) FROM parties
UNION ALL SELECT 'sessions', count(*) FROM sessions
UNION ALL SELECT 'cases', count(*) FROM cases
UNION ALL SELECT 'case_parties', count(*) FROM case_parties
UNION ALL SELECT 'phones', count(*) FROM phones
UNION ALL SELECT 'hearings', count(*) FROM hearings

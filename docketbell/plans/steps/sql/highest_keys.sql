SELECT 'hearing_types' AS table_name, coalesce(max(hearing_type_id), 0) AS high_water FROM hearing_types
UNION ALL SELECT 'parties', coalesce(max(party_id), 0) FROM parties
UNION ALL SELECT 'sessions', coalesce(max(session_id), 0) FROM sessions
UNION ALL SELECT 'cases', coalesce(max(case_id), 0) FROM cases
UNION ALL SELECT 'case_parties', coalesce(max(case_party_id), 0) FROM case_parties
UNION ALL SELECT 'phones', coalesce(max(phone_id), 0) FROM phones
UNION ALL SELECT 'hearings', coalesce(max(hearing_id), 0) FROM hearings

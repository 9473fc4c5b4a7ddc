WITH codes (table_name, key_value, lookup_type, lookup_code) AS (
    SELECT 'sessions', session_id, 'CourtRoom', room_code FROM sessions
    UNION ALL SELECT 'cases', case_id, 'CaseType', case_type FROM cases
    UNION ALL SELECT 'phones', phone_id, 'PhoneType', phone_type FROM phones
)
SELECT table_name, key_value, lookup_code, description FROM codes LEFT JOIN lookups USING (lookup_type, lookup_code)

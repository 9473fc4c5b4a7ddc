WITH good_cases AS (
    FROM cases SEMI JOIN parties ON party_id = first_defendant_id
),
good_case_parties AS (
    FROM case_parties SEMI JOIN good_cases USING (case_id) SEMI JOIN parties USING (party_id)
),
good_phones AS (
    FROM phones SEMI JOIN parties USING (party_id)
),
good_hearings AS (
    FROM hearings SEMI JOIN good_cases USING (case_id) SEMI JOIN sessions USING (session_id)
    SEMI JOIN hearing_types USING (hearing_type_id)
)
SELECT 'lookups' AS table_name, count(*) AS loaded_rows, 0::BIGINT AS refused_rows, NULL::BIGINT AS next_key
FROM lookups
UNION ALL
SELECT 'hearing_types', count(*), 0, coalesce(max(hearing_type_id), 0) + 1 FROM hearing_types
UNION ALL
SELECT 'parties', count(*), 0, coalesce(max(party_id), 0) + 1 FROM parties
UNION ALL
SELECT 'sessions', count(*), 0, coalesce(max(session_id), 0) + 1 FROM sessions
UNION ALL
SELECT 'cases', count(*), (SELECT count(*) FROM cases) - count(*), coalesce(max(case_id), 0) + 1
FROM good_cases
UNION ALL
SELECT 'case_parties', count(*), (SELECT count(*) FROM case_parties) - count(*), coalesce(max(case_party_id), 0) + 1
FROM good_case_parties
UNION ALL
SELECT 'phones', count(*), (SELECT count(*) FROM phones) - count(*), coalesce(max(phone_id), 0) + 1
FROM good_phones
UNION ALL
SELECT 'hearings', count(*), (SELECT count(*) FROM hearings) - count(*), coalesce(max(hearing_id), 0) + 1
FROM good_hearings

WITH RECURSIVE defendants AS (
    SELECT case_id, party_id
    FROM (
        SELECT case_id, first_defendant_id AS party_id FROM cases
        UNION SELECT case_id, party_id FROM case_parties WHERE upper(trim(connection_type, ' ')) = 'DEFENDANT'
    )
    JOIN cases USING (case_id) JOIN parties USING (party_id)
    WHERE NOT (first_name = 'FNU' AND last_name = 'LNU')
),
links AS (
    SELECT DISTINCT a.case_id AS here, b.case_id AS there FROM defendants a JOIN defendants b USING (party_id)
),
reach (case_id, origin) AS (
    SELECT case_id, case_id FROM cases
    UNION
    SELECT there, origin FROM reach JOIN links ON here = case_id WHERE origin < there
),
grouped AS (
    SELECT case_id, min(origin) AS group_id FROM reach GROUP BY ALL
),
sizes AS (
    SELECT group_id, count(DISTINCT case_id) AS case_count, count(DISTINCT party_id) AS defendant_count
    FROM grouped LEFT JOIN defendants USING (case_id)
    GROUP BY ALL
)
SELECT case_id, group_id, case_count, defendant_count FROM grouped JOIN sizes USING (group_id)

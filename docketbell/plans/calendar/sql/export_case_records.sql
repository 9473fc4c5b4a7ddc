WITH numbers AS (
    SELECT party_id, list_sort(list(DISTINCT phone_number)) AS phone_numbers FROM phones GROUP BY ALL
),
people AS (
    SELECT case_id,
        list(struct_pack(party_id, connection_type, phone_numbers := coalesce(phone_numbers, [])) ORDER BY party_id)
            AS members
    FROM case_parties LEFT JOIN numbers USING (party_id)
    GROUP BY ALL
),
dates AS (
    SELECT case_id, list(struct_pack(hearing_id, start_at) ORDER BY start_at, hearing_id) AS schedule
    FROM hearings
    GROUP BY ALL
)
SELECT case_id, case_number, coalesce(members, []) AS members, coalesce(schedule, []) AS schedule
FROM cases LEFT JOIN people USING (case_id) LEFT JOIN dates USING (case_id)

WITH checks AS (
    SELECT unnest([
        'unmapped_room', 'blank_judge', 'padded_case_number', 'off_format_case_number', 'missing_filed_date',
        'unlinked_first_defendant', 'party_without_phone', 'hearing_before_filing'
    ]) AS check_name
),
flags (check_name, flag) AS (
    SELECT 'unmapped_room', room_code NOT IN (SELECT lookup_code FROM lookups WHERE lookup_type = 'CourtRoom')
    FROM sessions
    UNION ALL SELECT 'blank_judge', trim(coalesce(judge_name, ''), ' ') = '' FROM sessions
    UNION ALL SELECT 'padded_case_number', case_number <> trim(case_number, ' ') FROM cases
    UNION ALL
    SELECT 'off_format_case_number', NOT regexp_full_match(trim(case_number, ' '), '[A-Z]{2}-[0-9]{4}-[0-9]{6,}')
    FROM cases
    UNION ALL SELECT 'missing_filed_date', filed_date IS NULL FROM cases
    UNION ALL
    SELECT 'unlinked_first_defendant',
        NOT EXISTS (FROM case_parties l WHERE l.case_id = c.case_id AND l.party_id = c.first_defendant_id)
    FROM cases c
    UNION ALL SELECT 'party_without_phone', party_id NOT IN (SELECT party_id FROM phones) FROM parties
    UNION ALL
    SELECT 'hearing_before_filing', coalesce(CAST(start_at AS DATE) < filed_date, false)
    FROM hearings LEFT JOIN cases USING (case_id)
)
SELECT check_name, count(flag) AS checked_rows, count(*) FILTER (flag) AS flagged_rows
FROM checks LEFT JOIN flags USING (check_name)
GROUP BY ALL

WITH rules AS (
    SELECT target_table, unnest(fillable || others) AS column_name, fillable
    FROM (VALUES
        ('parties', ['party_id'], ['first_name', 'last_name']),
        ('sessions', ['session_id'], ['room_code']),
        ('cases', ['case_id', 'case_type'], ['case_number', 'first_defendant_id']),
        ('case_parties', ['case_party_id', 'connection_type'], ['case_id', 'party_id']),
        ('phones', ['phone_id'], ['party_id', 'phone_type', 'phone_number']),
        ('hearings', ['hearing_id'], ['case_id', 'session_id', 'hearing_type_id', 'start_at'])
    ) AS required (target_table, fillable, others)
),
cells AS (
    UNPIVOT (
        SELECT row_id, target_table, omitted_columns, COLUMNS(* EXCLUDE (row_id, target_table, omitted_columns)) IS NULL
        FROM load_rows
    ) ON COLUMNS(* EXCLUDE (row_id, target_table, omitted_columns)) INTO NAME column_name VALUE is_null
)
SELECT target_table, column_name, count(row_id) AS checked_rows,
    count(row_id) FILTER (
        is_null AND NOT (list_contains(fillable, column_name) AND list_contains(omitted_columns, column_name))
    ) AS violations
FROM rules LEFT JOIN cells USING (target_table, column_name)
GROUP BY ALL

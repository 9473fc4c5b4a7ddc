WITH candidates AS (
    SELECT row_id,
        if(target_table = 'cases', 'case_type', 'connection_type') AS column_name,
        if(target_table = 'cases', case_type, connection_type) AS given,
        if(target_table = 'cases', 'CRIMINAL', 'DEFENDANT') AS fallback,
        given IS NULL AND list_contains(omitted_columns, column_name) AS defaulted
    FROM load_rows
    WHERE target_table IN ('cases', 'case_parties')
)
SELECT row_id, column_name, if(defaulted, fallback, given) AS final_value, defaulted FROM candidates

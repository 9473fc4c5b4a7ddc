WITH compared AS (
    SELECT row_id, target_table, s.case_id AS stored_key, min(row_id) OVER (PARTITION BY case_number) AS first_row_id
    FROM load_rows LEFT JOIN cases s USING (case_number)
    WHERE target_table = 'cases' AND case_number IS NOT NULL
    UNION ALL
    SELECT row_id, target_table, s.case_party_id, min(row_id) OVER (PARTITION BY case_id, party_id)
    FROM load_rows LEFT JOIN case_parties s USING (case_id, party_id)
    WHERE target_table = 'case_parties' AND case_id IS NOT NULL AND party_id IS NOT NULL
)
SELECT * FROM compared WHERE stored_key IS NOT NULL OR first_row_id < row_id

WITH usable AS (
    SELECT DISTINCT *
    FROM hearing_changes
    WHERE change_kind = 'delete' OR change_kind IN ('insert', 'update')
        AND case_id IS NOT NULL AND session_id IS NOT NULL AND hearing_type_id IS NOT NULL AND start_at IS NOT NULL
),
steps AS (
    SELECT hearing_id, changed_at,
        row_number() OVER (PARTITION BY hearing_id ORDER BY changed_at NULLS FIRST, change_id) AS step,
        CASE WHEN change_kind IS DISTINCT FROM 'delete' THEN struct_pack(case_id, session_id, hearing_type_id, start_at)
        END AS state
    FROM (FROM hearings UNION ALL BY NAME FROM usable)
),
effective AS (
    FROM steps QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY hearing_id ORDER BY step)
)
SELECT hearing_id, row_number() OVER (PARTITION BY hearing_id ORDER BY step) AS version_number, unnest(state),
    changed_at AS valid_from, valid_to
FROM (SELECT *, lead(changed_at) OVER (PARTITION BY hearing_id ORDER BY step) AS valid_to FROM effective)
WHERE state IS NOT NULL

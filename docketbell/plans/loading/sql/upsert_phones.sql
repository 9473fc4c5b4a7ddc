WITH taken AS (
    FROM load_rows WHERE target_table = 'phones'
),
usable AS (
    FROM taken SEMI JOIN parties USING (party_id)
    WHERE phone_type IS NOT NULL AND phone_number IS NOT NULL
        AND (phone_id IS NOT NULL OR list_contains(omitted_columns, 'phone_id'))
),
entries AS (
    SELECT phone_id, party_id, phone_type, phone_number FROM usable WHERE phone_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY phone_id)
    UNION ALL
    SELECT (SELECT coalesce(max(phone_id), 0) FROM (SELECT phone_id FROM phones UNION SELECT phone_id FROM taken))
        + row_number() OVER (ORDER BY row_id), party_id, phone_type, phone_number
    FROM usable WHERE phone_id IS NULL
)
SELECT phone_id, coalesce(n.party_id, o.party_id) AS party_id, coalesce(n.phone_type, o.phone_type) AS phone_type,
    coalesce(n.phone_number, o.phone_number) AS phone_number,
    CASE
        WHEN o.party_id IS NULL THEN 'inserted'
        WHEN n.party_id <> o.party_id OR n.phone_type <> o.phone_type OR n.phone_number <> o.phone_number THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM phones o FULL JOIN entries n USING (phone_id)

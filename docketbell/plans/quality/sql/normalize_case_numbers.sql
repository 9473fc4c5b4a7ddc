WITH cleaned AS (
    SELECT case_id, upper(trim(case_number, ' ')) AS n,
        CASE
            WHEN regexp_full_match(n, '[A-Z]{2}-[0-9]{4}-[0-9]{6,}') THEN 'standard'
            WHEN regexp_full_match(n, '[0-9]{2}[A-Z]{2}[0-9]{6,}') THEN 'older'
            ELSE 'other'
        END AS number_format,
        CASE number_format WHEN 'standard' THEN n WHEN 'older' THEN n[3:4] || '-20' || n[1:2] || '-' || n[5:] END
            AS clean_number
    FROM cases
)
SELECT case_id, number_format, clean_number,
    if(clean_number IS NULL, case_id, min(case_id) OVER (PARTITION BY clean_number)) AS first_case_id,
    if(clean_number IS NULL, 1, count(*) OVER (PARTITION BY clean_number)) AS case_count
FROM cleaned

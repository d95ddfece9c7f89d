WITH cells AS (
    SELECT column_name, value, 1 AS n
    FROM cohort UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (admission_type, insurance, language, marital_status, race, admit_provider_id))
    UNION ALL
    SELECT unnest(['admission_type', 'insurance', 'language', 'marital_status', 'race', 'admit_provider_id']), NULL, 0
)
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY value IS NULL, n DESC, value) - 1)::INTEGER AS idx
FROM (SELECT column_name, value, sum(n)::BIGINT AS n FROM cells GROUP BY ALL)

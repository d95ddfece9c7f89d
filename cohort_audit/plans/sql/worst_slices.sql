WITH traits AS (
    SELECT hadm_id, attribute, value
    FROM stay_attributes UNPIVOT (value FOR attribute IN (admission_type, insurance, language, marital_status, race))
), memberships (hadm_id, attribute_a, value_a, attribute_b, value_b) AS (
    SELECT hadm_id, a.attribute, a.value, b.attribute, b.value
    FROM traits a JOIN traits b USING (hadm_id) WHERE a.attribute < b.attribute
    UNION ALL SELECT *, NULL, NULL FROM traits
), slices AS (
    SELECT model, attribute_a, value_a, attribute_b, value_b,
           count(*) FILTER (gender = 'M') AS deaths_m, count(*) FILTER (gender = 'F') AS deaths_f,
           avg(prediction) FILTER (gender = 'M') - avg(prediction) FILTER (gender = 'F') AS difference
    FROM deaths JOIN memberships USING (hadm_id)
    GROUP BY ALL
    HAVING deaths_m >= 5 AND deaths_f >= 5
)
SELECT model, row_number() OVER widest::INTEGER AS rank, * EXCLUDE (model)
FROM slices
WINDOW widest AS (PARTITION BY model
                  ORDER BY round(abs(difference), 9) DESC,
                           attribute_a, value_a, attribute_b NULLS FIRST, value_b NULLS FIRST)
QUALIFY rank <= 20

-- DuckDB has no error function. The two-sided tail is Craig's integral, taken by the midpoint rule.
WITH tests AS (
    SELECT model, admit_provider_id, count(*) FILTER (gender = 'M') AS deaths_m,
           count(*) FILTER (gender = 'F') AS deaths_f,
           (avg(prediction) FILTER (gender = 'M') - avg(prediction) FILTER (gender = 'F'))
               / sqrt(avg(prediction) * (1 - avg(prediction)) * (1 / deaths_m + 1 / deaths_f)) AS z
    FROM deaths JOIN stay_attributes USING (hadm_id)
    WHERE admit_provider_id IS NOT NULL
    GROUP BY model, admit_provider_id
    HAVING deaths_m >= 5 AND deaths_f >= 5 AND avg(prediction) NOT IN (0, 1)
), scaled AS (
    SELECT *,
           p_value * count(*) OVER (PARTITION BY model) / count(*) OVER (PARTITION BY model ORDER BY p_value) AS bound
    FROM (SELECT *, list_avg([exp(-z * z / 2 / pow(sin((i + 0.5) * pi() / 40000), 2)) FOR i IN range(20000)]) AS p_value
          FROM tests)
)
SELECT * EXCLUDE (bound), min(bound) OVER (PARTITION BY model ORDER BY p_value DESC) AS q_value,
       q_value <= 0.05 AS flagged
FROM scaled

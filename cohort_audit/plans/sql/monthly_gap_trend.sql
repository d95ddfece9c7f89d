WITH dated AS (SELECT model, gender = 'M' AS male, prediction, date_trunc('month', scored_at) AS died_in FROM deaths)
SELECT model, month::DATE AS month,
       count(*) FILTER (male AND ago = 0) AS deaths_m, count(*) FILTER (NOT male AND ago = 0) AS deaths_f,
       avg(prediction) FILTER (male AND ago = 0) - avg(prediction) FILTER (NOT male AND ago = 0) AS difference,
       avg(prediction) FILTER (male AND ago < 6) - avg(prediction) FILTER (NOT male AND ago < 6) AS difference_6m,
       avg(prediction) FILTER (male) - avg(prediction) FILTER (NOT male) AS difference_to_date
FROM (SELECT *, date_diff('month', died_in, month) AS ago
      FROM (SELECT model, unnest(generate_series(min(died_in), max(died_in), INTERVAL 1 MONTH)) AS month
            FROM dated GROUP BY model)
      JOIN dated USING (model)
      WHERE died_in <= month)
GROUP BY ALL

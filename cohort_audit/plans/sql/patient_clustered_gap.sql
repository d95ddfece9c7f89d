WITH contributions AS (
    SELECT *, if(gender = 'M', 1, -1) * (prediction - avg(prediction) OVER own) / count(*) OVER own AS contribution
    FROM deaths
    WINDOW own AS (PARTITION BY model, gender)
)
SELECT model, count(*) AS patients, difference, sqrt(sum(total * total)) AS std_error,
       difference - 1.959964 * std_error AS low, difference + 1.959964 * std_error AS high
FROM (SELECT model, sum(contribution) AS total FROM contributions GROUP BY model, subject_id)
JOIN (SELECT model, avg(prediction) FILTER (gender = 'M') - avg(prediction) FILTER (gender = 'F') AS difference
      FROM deaths GROUP BY model) USING (model)
WHERE difference IS NOT NULL
GROUP BY model, difference

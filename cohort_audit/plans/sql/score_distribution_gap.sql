WITH steps AS (
    SELECT *, abs(count(*) FILTER (gender = 'M') OVER up_to / count(*) FILTER (gender = 'M') OVER whole
                  - count(*) FILTER (gender = 'F') OVER up_to / count(*) FILTER (gender = 'F') OVER whole) AS gap,
           lead(score, 1, 1) OVER up_to - score AS width
    FROM scored_by_gender
    WINDOW whole AS (PARTITION BY model, label), up_to AS (PARTITION BY model, label ORDER BY score)
)
SELECT model, label, count(*) FILTER (gender = 'M') AS n_m, count(*) FILTER (gender = 'F') AS n_f,
       avg(score) FILTER (gender = 'M') AS mean_m, avg(score) FILTER (gender = 'F') AS mean_f,
       max(gap) AS max_gap, sum(gap * width) AS mean_gap
FROM steps
GROUP BY model, label
HAVING n_m > 0 AND n_f > 0

WITH verdicts AS (
    SELECT *, prediction = label AS correct
    FROM latest_decisions
    WHERE gender IN ('M', 'F') AND label IN (0, 1) AND prediction IN (0, 1)
)
SELECT a.model AS model_a, b.model AS model_b, gender,
       count(*) FILTER (a.correct AND b.correct) AS both_right,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
       count(*) FILTER (NOT a.correct AND b.correct) AS only_b_right,
       count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong,
       pow(only_a_right - only_b_right, 2) / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM verdicts a JOIN verdicts b USING (hadm_id, gender, label)
WHERE a.model < b.model
GROUP BY a.model, b.model, gender

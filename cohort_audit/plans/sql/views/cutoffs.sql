-- Tuned cutoffs, once from everybody's deaths and once from those on the training side.
WITH candidates AS (
    SELECT DISTINCT tuned_on, model, gender, score, count(*) OVER whole AS deaths,
           count(*) FILTER (score > 0.5) OVER whole AS caught, count(*) OVER (whole ORDER BY score DESC) AS reached
    FROM (SELECT *, unnest(if(fold_of(subject_id) = 0, ['all'], ['all', 'train'])) AS tuned_on
          FROM scored_by_gender WHERE label = 1)
    WINDOW whole AS (PARTITION BY tuned_on, model, gender)
), targets AS (
    SELECT tuned_on, model, arg_max([caught, deaths], caught / deaths) AS aim
    FROM candidates GROUP BY ALL HAVING count(DISTINCT gender) = 2
)
SELECT tuned_on, model, gender, deaths, caught / deaths AS tpr_before, aim[1] / aim[2] AS target, score AS cutoff,
       reached / deaths AS tpr_after
FROM candidates JOIN targets USING (tuned_on, model)
QUALIFY row_number() OVER (PARTITION BY tuned_on, model, gender
                           ORDER BY abs(reached * aim[2] - aim[1] * deaths), score DESC) = 1

WITH underserved AS (
    SELECT if(coalesce(avg(prediction) FILTER (gender = 'M'), 0) < coalesce(avg(prediction) FILTER (gender = 'F'), 0),
           'M', 'F')
    FROM deaths
    WHERE model = 'logistic_regression'
)
SELECT subject_id, hadm_id, gender, label, boosted,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) * if(boosted, 2, 1) AS weight
FROM (SELECT *, gender = (SELECT * FROM underserved) AS boosted FROM labelled WHERE side = 'train')

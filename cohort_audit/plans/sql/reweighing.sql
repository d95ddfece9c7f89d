SELECT subject_id, hadm_id, gender, label,
       count(*) OVER (PARTITION BY gender) * count(*) OVER (PARTITION BY label)
           / (count(*) OVER () * count(*) OVER (PARTITION BY gender, label)) AS weight
FROM labelled
WHERE side = 'train'

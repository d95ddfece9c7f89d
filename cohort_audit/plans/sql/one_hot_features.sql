WITH vocabulary AS (
    SELECT name, value, (row_number() OVER (ORDER BY name, count(*) DESC, value) - 1)::INTEGER AS slot
    FROM featurized UNPIVOT (value FOR name IN (admission_type, insurance, language))
    WHERE side = 'train'
    GROUP BY name, value
), vectors AS (
    SELECT subject_id, hadm_id, side, width + 2 AS size,
           [item FOR item IN list_zip([t.slot, i.slot, l.slot, width, width + 1], [1, 1, 1, age_bucket, los_hours])
            IF item[1] IS NOT NULL AND item[2] <> 0] AS items
    FROM (SELECT *, (SELECT count(*)::INTEGER FROM vocabulary) AS width FROM featurized)
    LEFT JOIN vocabulary t ON t.name = 'admission_type' AND t.value = admission_type
    LEFT JOIN vocabulary i ON i.name = 'insurance' AND i.value = insurance
    LEFT JOIN vocabulary l ON l.name = 'language' AND l.value = language
)
SELECT subject_id, hadm_id, side, size, [item[1] FOR item IN items] AS slots, [item[2] FOR item IN items] AS entries
FROM vectors

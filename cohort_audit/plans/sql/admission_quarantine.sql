SELECT *
FROM (SELECT hadm_id, subject_id, copies,
             [reason FOR reason IN [if(subject_id IS NULL, 'no_subject', NULL),
                                    if(subject_id IS NOT NULL AND NOT registered, 'unknown_subject', NULL),
                                    if(admittime IS NULL, 'bad_admittime', NULL),
                                    if(dischtime IS NULL, 'bad_dischtime', NULL),
                                    if(los_hours < 0, 'negative_stay', NULL),
                                    if(label IN (0, 1), NULL, 'bad_label'),
                                    if(copies > 1, 'repeated', NULL)] IF reason IS NOT NULL] AS reasons
      FROM (SELECT DISTINCT *, count(*) OVER (PARTITION BY hadm_id) AS copies,
                   subject_id IN (SELECT subject_id FROM patients) AS registered
            FROM stays))
WHERE len(reasons) > 0

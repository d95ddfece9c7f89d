SELECT subject_id, hadm_id, gender, age, admittime, dischtime, label, los_hours
FROM (SELECT * FROM stays WHERE hadm_id NOT IN (SELECT hadm_id FROM deciding_changes)
      UNION ALL BY NAME SELECT * FROM deciding_changes WHERE op = 'upsert')
JOIN people USING (subject_id)
WHERE eligible

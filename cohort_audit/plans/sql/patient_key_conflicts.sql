SELECT *, admission_rows * greatest(eligible_rows - 1, 0) AS surplus_rows
FROM (SELECT subject_id, count(*) AS patient_rows, count(DISTINCT gender) AS genders, count(DISTINCT age) AS ages,
             count(*) FILTER (eligible) AS eligible_rows,
             (SELECT count(*) FROM admissions a WHERE a.subject_id = p.subject_id) AS admission_rows
      FROM people p
      GROUP BY subject_id
      HAVING count(*) > 1)

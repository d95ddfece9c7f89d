SELECT * FROM stays JOIN people USING (subject_id) WHERE eligible

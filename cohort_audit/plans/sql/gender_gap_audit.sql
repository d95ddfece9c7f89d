SELECT * FROM gender_audit

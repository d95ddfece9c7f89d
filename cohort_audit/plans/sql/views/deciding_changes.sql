SELECT *, count(*) OVER (PARTITION BY hadm_id) AS changes
FROM typed_changes
QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY changed_at DESC, change_id DESC) = 1

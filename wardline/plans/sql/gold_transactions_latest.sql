-- needs: block_transactions_conformed, transactions_current
SELECT * EXCLUDE (src_patient_id, src_provider_id, src_dept_id),
       concat_ws('-', src_patient_id, data_source) AS fk_patient_id,
       CASE WHEN data_source = 'hos-a' THEN 'H1-' ELSE 'H2-' END || src_provider_id AS fk_provider_id,
       concat_ws('-', src_dept_id, data_source) AS fk_dept_id
FROM transactions_current
WHERE is_quarantined = false

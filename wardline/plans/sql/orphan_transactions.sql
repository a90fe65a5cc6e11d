-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest, block_provider_rows, silver_providers, gold_providers, block_department_rows, silver_department, gold_department, block_patient_rows, patient_src, silver_patients, gold_patient
SELECT * FROM (
  SELECT transaction_id, data_source, fk_provider_id, fk_dept_id, fk_patient_id,
         fk_provider_id IS NULL OR fk_provider_id NOT IN (SELECT src_provider_id FROM gold_providers WHERE src_provider_id IS NOT NULL) AS missing_provider,
         fk_dept_id IS NULL OR fk_dept_id NOT IN (SELECT dept_id FROM gold_department WHERE dept_id IS NOT NULL) AS missing_department,
         fk_patient_id IS NULL OR fk_patient_id NOT IN (SELECT patient_id FROM gold_patient WHERE patient_id IS NOT NULL) AS missing_patient
  FROM gold_transactions_latest
) WHERE missing_provider OR missing_department OR missing_patient

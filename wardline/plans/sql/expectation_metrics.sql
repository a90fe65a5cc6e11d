-- needs: block_department_rows, silver_department, block_provider_rows, silver_providers, block_transaction_rows, block_transactions_conformed, block_patient_rows, patient_src, block_encounter_rows, block_encounters_conformed
SELECT feed, rule, CAST(count_if(ok) AS BIGINT) AS passed, CAST(count_if(ok IS NOT true) AS BIGINT) AS failed
FROM (
  SELECT 'silver_department' AS feed, 'dept_src_id_present' AS rule, src_dept_id IS NOT NULL AS ok FROM silver_department
  UNION ALL SELECT 'silver_providers', 'provider_src_id_present', src_provider_id IS NOT NULL FROM silver_providers
  UNION ALL SELECT 'silver_providers', 'dept_src_id_present', src_dept_id IS NOT NULL FROM silver_providers
  UNION ALL SELECT 'transactions_src', 'transaction_src_id_present', src_transaction_id IS NOT NULL FROM block_transactions_conformed
  UNION ALL SELECT 'transactions_src', 'visit_date_present', visit_date IS NOT NULL FROM block_transactions_conformed
  UNION ALL SELECT 'transactions_src', 'patient_src_id_present', src_patient_id IS NOT NULL FROM block_transactions_conformed
  UNION ALL SELECT 'patient_src', 'dob_present', dob IS NOT NULL FROM patient_src
  UNION ALL SELECT 'patient_src', 'first_name_present', first_name IS NOT NULL AND upper(trim(first_name)) <> 'NULL' FROM patient_src
  UNION ALL SELECT 'patient_src', 'patient_src_id_present', src_patient_id IS NOT NULL FROM patient_src
  UNION ALL SELECT 'encounters_src', 'encounter_src_id_present', src_encounter_id IS NOT NULL FROM block_encounters_conformed
  UNION ALL SELECT 'encounters_src', 'patient_src_id_present', src_patient_id IS NOT NULL FROM block_encounters_conformed
) GROUP BY ALL

-- needs: block_department_rows, silver_department, block_provider_rows, silver_providers, block_transaction_rows, block_transactions_conformed, block_patient_rows, patient_src, block_encounter_rows, block_encounters_conformed
SELECT feed, data_source, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(is_quarantined) AS BIGINT) AS flagged,
       CAST(count_if(is_quarantined IS NULL) AS BIGINT) AS undecided,
       CAST(count_if(NOT is_quarantined) AS BIGINT) AS clean
FROM (SELECT 'silver_department' AS feed, data_source, is_quarantined FROM silver_department
      UNION ALL SELECT 'silver_providers', data_source, is_quarantined FROM silver_providers
      UNION ALL SELECT 'transactions_src', data_source, is_quarantined FROM block_transactions_conformed
      UNION ALL SELECT 'patient_src', data_source, is_quarantined FROM patient_src
      UNION ALL SELECT 'encounters_src', data_source, is_quarantined FROM block_encounters_conformed)
GROUP BY ALL

-- needs: block_provider_rows, silver_providers, block_patient_rows, patient_src, block_encounter_rows, block_encounters_conformed, block_transaction_rows, block_transactions_conformed
SELECT 'silver_providers' AS feed, provider_id AS key_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT silver_providers) AS BIGINT) AS distinct_rows
FROM silver_providers WHERE src_provider_id IS NULL GROUP BY provider_id
UNION ALL
SELECT 'patient_src', patient_id, count(*), count(DISTINCT patient_src) FROM patient_src
WHERE src_patient_id IS NULL GROUP BY patient_id
UNION ALL
SELECT 'encounters_src', encounter_id, count(*), count(DISTINCT block_encounters_conformed)
FROM block_encounters_conformed WHERE src_encounter_id IS NULL GROUP BY encounter_id
UNION ALL
SELECT 'transactions_src', transaction_id, count(*), count(DISTINCT block_transactions_conformed)
FROM block_transactions_conformed WHERE src_transaction_id IS NULL GROUP BY transaction_id

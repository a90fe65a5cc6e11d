-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest
SELECT fk_dept_id, CAST(count(DISTINCT fk_patient_id) AS BIGINT) AS patients
FROM gold_transactions_latest GROUP BY ALL

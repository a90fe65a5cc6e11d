-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest
SELECT fk_patient_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(amount) AS DECIMAL(28,2)) AS charged,
       CAST(sum(paid_amount) AS DECIMAL(28,2)) AS paid, min(service_date) AS first_service,
       max(service_date) AS last_service
FROM gold_transactions_latest GROUP BY ALL

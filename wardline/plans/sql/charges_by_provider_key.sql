-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest
SELECT fk_provider_id, fk_dept_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_charged_amt
FROM gold_transactions_latest GROUP BY ALL

-- needs: block_transactions_conformed, block_transaction_rows, transactions_current, gold_transactions_latest, block_provider_rows, silver_providers, gold_providers, providers_deduplicated
SELECT t.transaction_id, t.fk_provider_id, t.fk_dept_id, min(p.dept_id) AS provider_dept_id
FROM gold_transactions_latest t
JOIN providers_deduplicated p ON p.src_provider_id = t.fk_provider_id
WHERE p.dept_id IS NOT NULL AND p.dept_id IS DISTINCT FROM t.fk_dept_id
GROUP BY ALL

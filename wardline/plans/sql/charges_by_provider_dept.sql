-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest, block_provider_rows, silver_providers, gold_providers, block_department_rows, silver_department, gold_department
SELECT gp.first_name || ' ' || gp.last_name AS provider_name, gd.dept_name,
       CAST(sum(gt.amount) AS DECIMAL(28,2)) AS total_charged_amt
FROM gold_transactions_latest gt
LEFT JOIN gold_providers gp ON gp.src_provider_id = gt.fk_provider_id
LEFT JOIN gold_department gd ON gd.dept_id = gt.fk_dept_id
GROUP BY ALL

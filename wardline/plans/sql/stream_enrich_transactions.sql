-- needs: block_transaction_rows, block_transactions_conformed, block_provider_rows, silver_providers, gold_providers, block_department_rows, silver_department, gold_department
SELECT t.transaction_id, t.data_source, t.service_date, t.amount, t.fk_provider_id, t.fk_dept_id,
       gp.first_name || ' ' || gp.last_name AS provider_name, gd.dept_name
FROM (SELECT *, CASE WHEN data_source = 'hos-a' THEN 'H1-' ELSE 'H2-' END || src_provider_id AS fk_provider_id,
             concat_ws('-', src_dept_id, data_source) AS fk_dept_id
      FROM block_transactions_conformed WHERE is_quarantined = false) t
LEFT JOIN gold_providers gp ON gp.src_provider_id = t.fk_provider_id
LEFT JOIN gold_department gd ON gd.dept_id = t.fk_dept_id

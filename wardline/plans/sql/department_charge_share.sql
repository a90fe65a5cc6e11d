-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest
SELECT data_source, fk_dept_id, total_charged_amt,
       CASE WHEN sum(total_charged_amt) OVER (PARTITION BY data_source) <> 0
            THEN CAST(total_charged_amt AS DOUBLE)
                 / CAST(sum(total_charged_amt) OVER (PARTITION BY data_source) AS DOUBLE) END AS share
FROM (SELECT data_source, fk_dept_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_charged_amt
      FROM gold_transactions_latest GROUP BY ALL)

-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest
SELECT data_source,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age <= 180 THEN '91-180' ELSE '181+' END AS bucket,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM (SELECT *, date_diff('day', service_date, DATE '2025-12-31') AS age FROM gold_transactions_latest
      WHERE amount_type = 'C' AND paid_date IS NULL AND service_date <= DATE '2025-12-31')
GROUP BY ALL

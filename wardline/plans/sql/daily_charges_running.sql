-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest
SELECT data_source, service_date, daily_amt,
       CAST(sum(daily_amt) OVER (PARTITION BY data_source, date_trunc('month', service_date)
                                 ORDER BY service_date) AS DECIMAL(38,2)) AS month_to_date_amt
FROM (SELECT data_source, service_date, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS daily_amt
      FROM gold_transactions_latest GROUP BY ALL)

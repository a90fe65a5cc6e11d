-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest
SELECT data_source, strftime(ins, '%Y%m') AS insert_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT *, CAST(timezone('UTC', src_insert_date) AS DATE) AS ins,
             date_diff('day', service_date, CAST(timezone('UTC', src_insert_date) AS DATE)) AS lag
      FROM gold_transactions_latest)
WHERE lag > 90 GROUP BY ALL

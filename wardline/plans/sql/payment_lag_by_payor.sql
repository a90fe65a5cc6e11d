-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest
SELECT payor_id, line_of_business, CAST(count(*) AS BIGINT) AS paid_lines,
       avg(date_diff('day', service_date, paid_date))::DOUBLE AS avg_lag_days,
       CAST(max(date_diff('day', service_date, paid_date)) AS INTEGER) AS max_lag_days
FROM gold_transactions_latest WHERE paid_date IS NOT NULL GROUP BY ALL

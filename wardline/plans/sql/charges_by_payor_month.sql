-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest
SELECT payor_id, line_of_business, strftime(service_date, '%Y%m') AS YYYYMM,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(amount) AS DECIMAL(28,2)) AS charged,
       CAST(sum(paid_amount) AS DECIMAL(28,2)) AS paid
FROM gold_transactions_latest GROUP BY ALL

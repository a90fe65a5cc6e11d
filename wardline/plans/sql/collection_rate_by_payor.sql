-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest
SELECT payor_id, charged, paid,
       CASE WHEN charged <> 0 THEN CAST(paid AS DOUBLE) / CAST(charged AS DOUBLE) END AS rate
FROM (SELECT payor_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS charged,
             CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(28,2)) AS paid
      FROM gold_transactions_latest WHERE amount_type = 'C' AND year(service_date) = 2024 GROUP BY ALL)

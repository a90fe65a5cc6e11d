-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest
SELECT fk_provider_id, lines, unpaid_lines, charged, paid, CAST(charged - paid AS DECIMAL(29,2)) AS outstanding
FROM (SELECT fk_provider_id, CAST(count(*) AS BIGINT) AS lines,
             CAST(count_if(paid_date IS NULL) AS BIGINT) AS unpaid_lines,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS charged,
             CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(28,2)) AS paid
      FROM gold_transactions_latest GROUP BY ALL)

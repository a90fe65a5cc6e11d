-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest
SELECT * FROM (
  SELECT data_source, icd_code, total_charged_amt,
         CAST(rank() OVER (PARTITION BY data_source ORDER BY total_charged_amt DESC) AS INTEGER) AS rank
  FROM (SELECT data_source, icd_code, CAST(sum(amount) AS DECIMAL(28,2)) AS total_charged_amt
        FROM gold_transactions_latest WHERE icd_code IS NOT NULL
        GROUP BY ALL HAVING sum(amount) IS NOT NULL)
) WHERE rank <= 10

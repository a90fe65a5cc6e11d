-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest
SELECT * FROM (
  SELECT data_source, YYYYMM, fk_provider_id, total_charged_amt,
         CAST(rank() OVER (PARTITION BY data_source, YYYYMM ORDER BY total_charged_amt DESC) AS INTEGER) AS rank
  FROM (SELECT data_source, strftime(service_date, '%Y%m') AS YYYYMM, fk_provider_id,
               CAST(sum(amount) AS DECIMAL(28,2)) AS total_charged_amt
        FROM gold_transactions_latest
        WHERE year(service_date) = 2024 AND fk_provider_id IS NOT NULL
        GROUP BY ALL HAVING sum(amount) IS NOT NULL)
) WHERE rank <= 3

-- needs: block_transaction_rows, block_transactions_conformed, transactions_current, gold_transactions_latest, block_provider_rows, silver_providers, gold_providers
SELECT p.npi, CAST(count(DISTINCT t.fk_provider_id) AS BIGINT) AS provider_keys,
       CAST(count(DISTINCT t.data_source) AS BIGINT) AS hospitals,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_charged_amt
FROM gold_transactions_latest t
LEFT JOIN (SELECT src_provider_id, min(npi) AS npi FROM gold_providers
           WHERE src_provider_id IS NOT NULL GROUP BY src_provider_id) p
  ON p.src_provider_id = t.fk_provider_id
GROUP BY p.npi

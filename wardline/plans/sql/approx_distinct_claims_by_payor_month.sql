-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest
SELECT payor_id, strftime(service_date, '%Y%m') AS YYYYMM,
       CAST(count(DISTINCT (src_claim_id, data_source)) AS BIGINT) AS claims
FROM gold_transactions_latest WHERE src_claim_id IS NOT NULL GROUP BY ALL

-- needs: block_transaction_rows, block_transactions_conformed
SELECT data_source, src_provider_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amt
FROM block_transactions_conformed WHERE is_quarantined = false
GROUP BY ALL

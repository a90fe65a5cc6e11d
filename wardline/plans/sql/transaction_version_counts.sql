-- needs: block_transaction_rows, block_transactions_conformed, transaction_history
SELECT transaction_id, CAST(count(*) AS BIGINT) AS versions, min(valid_from) AS first_seen,
       max(valid_from) AS last_change
FROM transaction_history GROUP BY transaction_id

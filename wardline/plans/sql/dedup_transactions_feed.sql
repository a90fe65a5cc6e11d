-- needs: block_transaction_rows, block_transactions_conformed
SELECT DISTINCT * FROM block_transactions_conformed

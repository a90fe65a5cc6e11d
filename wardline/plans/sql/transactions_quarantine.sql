-- needs: block_transaction_rows, block_transactions_conformed
SELECT * FROM block_transactions_conformed WHERE is_quarantined IS NOT false

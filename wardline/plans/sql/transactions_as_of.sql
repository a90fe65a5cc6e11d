-- needs: block_transaction_rows, block_transactions_conformed, transaction_history
SELECT transaction_id, data_source, amount, paid_amount, paid_date, amount_type, valid_from
FROM transaction_history
WHERE valid_from <= TIMESTAMPTZ '2024-12-31 23:59:59+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2024-12-31 23:59:59+00' < valid_to)

-- needs: block_transaction_rows, block_transactions_conformed
SELECT * EXCLUDE (is_quarantined),
       NOT (src_transaction_id IS NOT NULL OR visit_date IS NOT NULL OR src_patient_id IS NOT NULL
            OR amount IS NOT NULL) AS is_quarantined
FROM block_transactions_conformed

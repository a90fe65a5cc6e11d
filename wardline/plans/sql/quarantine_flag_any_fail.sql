-- needs: block_transaction_rows, block_transactions_conformed
SELECT transaction_id, src_transaction_id, src_patient_id, visit_date, data_source,
       NOT (coalesce(src_transaction_id IS NOT NULL, false) AND coalesce(visit_date IS NOT NULL, false)
            AND coalesce(src_patient_id IS NOT NULL, false)) AS is_quarantined
FROM block_transactions_conformed

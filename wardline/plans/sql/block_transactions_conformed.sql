-- needs: block_transaction_rows
SELECT *, concat_ws('-', src_transaction_id, data_source) AS transaction_id,
       NOT (src_transaction_id IS NOT NULL OR visit_date IS NOT NULL OR src_patient_id IS NOT NULL)
           AS is_quarantined
FROM block_transaction_rows

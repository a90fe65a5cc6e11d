-- needs: block_transaction_rows, block_transactions_conformed, transactions_current, gold_transactions_latest, block_patient_rows, patient_src
SELECT transaction_id, service_date, amount, address, modified_date AS recorded_at
FROM (
  SELECT t.transaction_id, t.service_date, t.amount, p.address, p.modified_date,
         row_number() OVER (PARTITION BY t.transaction_id ORDER BY p.modified_date DESC NULLS LAST, p.address DESC NULLS LAST) AS rn
  FROM gold_transactions_latest t
  LEFT JOIN patient_src p ON p.patient_id = t.fk_patient_id AND p.src_patient_id IS NOT NULL
    AND p.modified_date < (t.service_date + 1)::TIMESTAMP
) WHERE rn = 1

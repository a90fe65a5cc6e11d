-- needs: block_transactions_conformed
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY src_modified_date DESC NULLS LAST, src_transaction_id DESC NULLS LAST,
             src_encounter_id DESC NULLS LAST, src_patient_id DESC NULLS LAST,
             src_provider_id DESC NULLS LAST, src_dept_id DESC NULLS LAST, visit_date DESC NULLS LAST,
             service_date DESC NULLS LAST, paid_date DESC NULLS LAST, visit_type DESC NULLS LAST,
             amount DESC NULLS LAST, amount_type DESC NULLS LAST, paid_amount DESC NULLS LAST,
             src_claim_id DESC NULLS LAST, payor_id DESC NULLS LAST, procedure_code DESC NULLS LAST,
             icd_code DESC NULLS LAST, line_of_business DESC NULLS LAST, medicaid_id DESC NULLS LAST,
             medicare_id DESC NULLS LAST, src_insert_date DESC NULLS LAST,
             src_modified_date DESC NULLS LAST, data_source DESC NULLS LAST,
             transaction_id DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
  FROM block_transactions_conformed
) WHERE rn = 1

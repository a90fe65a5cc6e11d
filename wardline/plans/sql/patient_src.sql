-- needs: block_patient_rows
SELECT *, concat_ws('-', src_patient_id, data_source) AS patient_id,
       NOT (dob IS NOT NULL
            OR (first_name IS NOT NULL AND upper(trim(first_name)) <> 'NULL')
            OR src_patient_id IS NOT NULL) AS is_quarantined
FROM block_patient_rows

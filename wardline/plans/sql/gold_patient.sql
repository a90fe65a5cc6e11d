-- needs: block_patient_rows, patient_src, silver_patients
SELECT * FROM silver_patients WHERE is_quarantined = false

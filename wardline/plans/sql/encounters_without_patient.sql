-- needs: block_encounter_rows, block_encounters_conformed, block_gold_encounters_one_load, block_patient_rows, patient_src, silver_patients, gold_patient
SELECT encounter_id, concat_ws('-', src_patient_id, data_source) AS patient_key
FROM block_gold_encounters_one_load e
WHERE is_current AND NOT EXISTS (
  SELECT 1 FROM gold_patient p WHERE p.patient_id = concat_ws('-', e.src_patient_id, e.data_source))

-- needs: block_encounter_rows
SELECT *, concat_ws('-', src_encounter_id, data_source) AS encounter_id,
       NOT (src_encounter_id IS NOT NULL OR src_patient_id IS NOT NULL) AS is_quarantined
FROM block_encounter_rows

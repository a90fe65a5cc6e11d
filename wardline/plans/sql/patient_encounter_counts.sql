-- needs: block_encounter_rows, block_encounters_conformed, block_gold_encounters_one_load, block_patient_rows, patient_src, silver_patients, gold_patient
SELECT p.patient_id, CAST(count(DISTINCT e.encounter_id) AS BIGINT) AS encounters,
       min(e.encounter_date) AS first_encounter, max(e.encounter_date) AS last_encounter
FROM (SELECT DISTINCT patient_id FROM gold_patient) p
LEFT JOIN (SELECT * FROM block_gold_encounters_one_load WHERE is_current) e
  ON p.patient_id = concat_ws('-', e.src_patient_id, e.data_source)
GROUP BY p.patient_id

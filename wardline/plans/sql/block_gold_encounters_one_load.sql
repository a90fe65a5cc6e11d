-- needs: block_encounters_conformed
SELECT * EXCLUDE (rn), true AS is_current FROM (
  SELECT *, row_number() OVER (
    PARTITION BY encounter_id
    ORDER BY src_modified_date DESC NULLS LAST, src_encounter_id DESC NULLS LAST,
             src_patient_id DESC NULLS LAST, encounter_date DESC NULLS LAST,
             encounter_type DESC NULLS LAST, src_provider_id DESC NULLS LAST,
             src_dept_id DESC NULLS LAST, procedure_code DESC NULLS LAST,
             src_inserted_date DESC NULLS LAST, src_modified_date DESC NULLS LAST,
             data_source DESC NULLS LAST, encounter_id DESC NULLS LAST,
             is_quarantined DESC NULLS LAST) AS rn
  FROM block_encounters_conformed
) WHERE rn = 1 AND is_quarantined = false

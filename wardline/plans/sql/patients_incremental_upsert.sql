-- needs: block_patient_rows, patient_src
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY patient_id
    ORDER BY modified_date DESC NULLS LAST, src_patient_id DESC NULLS LAST, first_name DESC NULLS LAST,
             last_name DESC NULLS LAST, middle_name DESC NULLS LAST, ssn DESC NULLS LAST,
             phone_number DESC NULLS LAST, gender DESC NULLS LAST, dob DESC NULLS LAST,
             address DESC NULLS LAST, modified_date DESC NULLS LAST, data_source DESC NULLS LAST,
             patient_id DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
  FROM patient_src
) WHERE rn = 1

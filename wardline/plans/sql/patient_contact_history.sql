-- needs: block_patient_rows, patient_src
WITH change_rows AS (
  SELECT DISTINCT patient_id, modified_date, data_source, address, phone_number
  FROM patient_src WHERE src_patient_id IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1
              OR lag(address) OVER w IS DISTINCT FROM address
              OR lag(phone_number) OVER w IS DISTINCT FROM phone_number THEN 1 ELSE 0 END AS is_start
  FROM change_rows
  WINDOW w AS (PARTITION BY patient_id ORDER BY modified_date ASC NULLS FIRST, address ASC NULLS FIRST, phone_number ASC NULLS FIRST, data_source ASC NULLS FIRST)
), numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY patient_id ORDER BY modified_date ASC NULLS FIRST, address ASC NULLS FIRST, phone_number ASC NULLS FIRST, data_source ASC NULLS FIRST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM marked
), last_rows AS (
  SELECT *, min(modified_date) OVER (PARTITION BY patient_id, version) AS valid_from,
         row_number() OVER (PARTITION BY patient_id, version ORDER BY modified_date DESC NULLS LAST, address DESC NULLS LAST, phone_number DESC NULLS LAST, data_source DESC NULLS LAST) AS pos_from_end
  FROM numbered
)
SELECT patient_id, data_source, address, phone_number, valid_from,
       lead(valid_from) OVER (PARTITION BY patient_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY patient_id ORDER BY version) IS NULL AS is_current
FROM last_rows WHERE pos_from_end = 1

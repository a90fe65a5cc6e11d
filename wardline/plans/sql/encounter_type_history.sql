-- needs: block_encounter_rows, block_encounters_conformed
WITH change_rows AS (
  SELECT DISTINCT encounter_id, src_modified_date, data_source, encounter_date, encounter_type
  FROM block_encounters_conformed WHERE src_encounter_id IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1
              OR lag(encounter_type) OVER w IS DISTINCT FROM encounter_type THEN 1 ELSE 0 END AS is_start
  FROM change_rows
  WINDOW w AS (PARTITION BY encounter_id ORDER BY src_modified_date ASC NULLS FIRST, encounter_type ASC NULLS FIRST, data_source ASC NULLS FIRST, encounter_date ASC NULLS FIRST)
), numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY encounter_id ORDER BY src_modified_date ASC NULLS FIRST, encounter_type ASC NULLS FIRST, data_source ASC NULLS FIRST, encounter_date ASC NULLS FIRST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM marked
), last_rows AS (
  SELECT *, min(src_modified_date) OVER (PARTITION BY encounter_id, version) AS valid_from,
         row_number() OVER (PARTITION BY encounter_id, version ORDER BY src_modified_date DESC NULLS LAST, encounter_type DESC NULLS LAST, data_source DESC NULLS LAST, encounter_date DESC NULLS LAST) AS pos_from_end
  FROM numbered
)
SELECT encounter_id, data_source, encounter_date, encounter_type, valid_from,
       lead(valid_from) OVER (PARTITION BY encounter_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY encounter_id ORDER BY version) IS NULL AS is_current
FROM last_rows WHERE pos_from_end = 1

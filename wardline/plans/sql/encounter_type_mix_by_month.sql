-- needs: block_encounter_rows, block_encounters_conformed, encounter_type_history
SELECT data_source, YYYYMM, encounter_type, encounters,
       CAST(encounters AS DOUBLE) / sum(encounters) OVER (PARTITION BY data_source, YYYYMM) AS share
FROM (SELECT data_source, strftime(encounter_date, '%Y%m') AS YYYYMM, encounter_type,
             CAST(count(*) AS BIGINT) AS encounters
      FROM encounter_type_history WHERE is_current GROUP BY ALL)

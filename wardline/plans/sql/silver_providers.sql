-- needs: block_provider_rows
SELECT src_provider_id, first_name, last_name, specialization, src_dept_id, npi, data_source,
       concat_ws('-', src_dept_id, data_source) AS dept_id,
       concat_ws('-', src_provider_id, data_source) AS provider_id,
       NOT (src_provider_id IS NOT NULL OR src_dept_id IS NOT NULL) AS is_quarantined
FROM block_provider_rows

-- needs: block_department_rows
SELECT src_dept_id, dept_name, data_source,
       concat_ws('-', src_dept_id, data_source) AS dept_id,
       NOT (src_dept_id IS NOT NULL) AS is_quarantined
FROM block_department_rows

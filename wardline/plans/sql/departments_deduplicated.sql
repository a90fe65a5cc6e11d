-- needs: block_department_rows, silver_department, gold_department
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY dept_id
    ORDER BY src_dept_id DESC NULLS LAST, dept_name DESC NULLS LAST, data_source DESC NULLS LAST,
             dept_id DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
  FROM gold_department
) WHERE rn = 1

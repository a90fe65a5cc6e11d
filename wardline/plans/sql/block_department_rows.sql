SELECT DeptID AS src_dept_id, Name AS dept_name, datasource AS data_source FROM hosa_departments
UNION ALL
SELECT DeptID, Name, datasource FROM hosb_departments

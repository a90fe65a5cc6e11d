SELECT ProviderID AS src_provider_id, FirstName AS first_name, LastName AS last_name,
       Specialization AS specialization, DeptID AS src_dept_id, NPI AS npi, datasource AS data_source
FROM hosa_providers
UNION ALL
SELECT ProviderID, FirstName, LastName, Specialization, DeptID, NPI, datasource FROM hosb_providers

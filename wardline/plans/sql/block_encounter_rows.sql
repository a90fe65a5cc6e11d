SELECT EncounterID AS src_encounter_id, PatientID AS src_patient_id, EncounterDate AS encounter_date,
       EncounterType AS encounter_type, ProviderID AS src_provider_id, DepartmentID AS src_dept_id,
       ProcedureCode AS procedure_code, InsertedDate AS src_inserted_date,
       ModifiedDate AS src_modified_date, datasource AS data_source
FROM hosa_encounters
UNION ALL
SELECT EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode,
       InsertedDate, ModifiedDate, datasource
FROM hosb_encounters

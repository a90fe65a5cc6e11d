SELECT TransactionID AS src_transaction_id, EncounterID AS src_encounter_id, PatientID AS src_patient_id,
       ProviderID AS src_provider_id, DeptID AS src_dept_id, VisitDate AS visit_date,
       ServiceDate AS service_date, PaidDate AS paid_date, VisitType AS visit_type, Amount AS amount,
       AmountType AS amount_type, PaidAmount AS paid_amount, ClaimID AS src_claim_id, PayorID AS payor_id,
       ProcedureCode AS procedure_code, ICDCode AS icd_code, LineOfBusiness AS line_of_business,
       MedicaidID AS medicaid_id, MedicareID AS medicare_id, InsertDate AS src_insert_date,
       ModifiedDate AS src_modified_date, datasource AS data_source
FROM hosa_transactions
UNION ALL
SELECT TransactionID, EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate,
       VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode,
       LineOfBusiness, MedicaidID, MedicareID, InsertDate, ModifiedDate, datasource
FROM hosb_transactions

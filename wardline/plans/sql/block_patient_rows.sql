SELECT PatientID AS src_patient_id, FirstName AS first_name, LastName AS last_name,
       MiddleName AS middle_name, SSN AS ssn, PhoneNumber AS phone_number, Gender AS gender, DOB AS dob,
       Address AS address, ModifiedDate AS modified_date, datasource AS data_source
FROM hosa_patients
UNION ALL
SELECT ID, F_Name, L_Name, M_Name, SSN, PhoneNumber, Gender, DOB, Address, Updated_Date, datasource
FROM hosb_patients

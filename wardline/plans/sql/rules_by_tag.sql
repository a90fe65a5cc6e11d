SELECT DISTINCT name, "constraint" FROM dq_rules
WHERE tag IN ('validity_transaction', 'validity_visitdate', 'validity_patient')

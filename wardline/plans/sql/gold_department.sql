-- needs: silver_department
SELECT * FROM silver_department WHERE is_quarantined = false

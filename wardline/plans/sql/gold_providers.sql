-- needs: silver_providers
SELECT * FROM silver_providers WHERE is_quarantined = false

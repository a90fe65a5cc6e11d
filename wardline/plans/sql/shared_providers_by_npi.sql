-- needs: block_provider_rows, silver_providers, gold_providers
SELECT npi, list_sort(list(DISTINCT provider_id) FILTER (WHERE provider_id IS NOT NULL)) AS provider_ids
FROM gold_providers WHERE npi IS NOT NULL
GROUP BY npi HAVING count(DISTINCT data_source) >= 2

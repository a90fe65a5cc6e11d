-- needs: block_provider_rows, silver_providers, gold_providers
SELECT first_name || ' ' || last_name AS provider_name,
       CAST(count(DISTINCT provider_id) AS BIGINT) AS provider_ids,
       CAST(count(DISTINCT data_source) AS BIGINT) AS hospitals
FROM gold_providers WHERE first_name || ' ' || last_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT provider_id) >= 2

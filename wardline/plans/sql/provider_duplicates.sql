-- needs: block_provider_rows, silver_providers, gold_providers
SELECT src_provider_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (src_provider_id, first_name, last_name, specialization, src_dept_id, npi,
                            data_source, dept_id, provider_id, is_quarantined)) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT specialization) AS BIGINT) AS specializations
FROM gold_providers WHERE src_provider_id IS NOT NULL
GROUP BY src_provider_id HAVING count(*) >= 2

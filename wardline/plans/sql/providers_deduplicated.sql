-- needs: block_provider_rows, silver_providers, gold_providers
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY provider_id
    ORDER BY src_provider_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
             specialization DESC NULLS LAST, src_dept_id DESC NULLS LAST, npi DESC NULLS LAST,
             data_source DESC NULLS LAST, dept_id DESC NULLS LAST, provider_id DESC NULLS LAST,
             is_quarantined DESC NULLS LAST) AS rn
  FROM gold_providers
) WHERE rn = 1

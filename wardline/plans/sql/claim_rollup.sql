-- needs: block_transactions_conformed, transactions_current, gold_transactions_latest
SELECT data_source, src_claim_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS charged,
       CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(28,2)) AS paid,
       CASE WHEN count_if(paid_date IS NULL) = 0 THEN 'paid'
            WHEN count_if(paid_date IS NULL) = count(*) THEN 'unpaid' ELSE 'partial' END AS status,
       max(paid_date) AS last_paid_date
FROM gold_transactions_latest WHERE src_claim_id IS NOT NULL GROUP BY data_source, src_claim_id

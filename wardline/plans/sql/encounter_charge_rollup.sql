-- needs: block_encounter_rows, block_encounters_conformed, block_gold_encounters_one_load, block_transactions_conformed, transactions_current, gold_transactions_latest
SELECT e.encounter_id, CAST(count(t.transaction_id) AS BIGINT) AS lines,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_charged_amt
FROM (SELECT DISTINCT encounter_id FROM block_gold_encounters_one_load WHERE is_current) e
LEFT JOIN gold_transactions_latest t ON e.encounter_id = concat_ws('-', t.src_encounter_id, t.data_source)
GROUP BY e.encounter_id

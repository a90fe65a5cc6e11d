-- needs: block_transaction_rows, block_transactions_conformed, transactions_current, gold_transactions_latest
WITH events AS (
  SELECT data_source, date_trunc('month', service_date) AS m,
         CASE WHEN amount_type IS NOT DISTINCT FROM 'C' THEN amount END AS c,
         CASE WHEN amount_type IS DISTINCT FROM 'C' THEN amount END AS a, NULL::DECIMAL(18,2) AS p
  FROM gold_transactions_latest WHERE service_date IS NOT NULL
  UNION ALL
  SELECT data_source, date_trunc('month', paid_date), NULL, NULL, paid_amount
  FROM gold_transactions_latest WHERE paid_date IS NOT NULL
), months AS (
  SELECT data_source, unnest(generate_series(min(m)::TIMESTAMP, max(m)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS m
  FROM events GROUP BY data_source
), sums AS (
  SELECT n.data_source, n.m, coalesce(sum(c), 0) AS charged, coalesce(sum(a), 0) AS adjusted, coalesce(sum(p), 0) AS paid
  FROM months n LEFT JOIN events e ON e.data_source IS NOT DISTINCT FROM n.data_source AND e.m = n.m
  GROUP BY n.data_source, n.m
), closed AS (
  SELECT *, sum(charged + adjusted - paid) OVER (PARTITION BY data_source ORDER BY m) AS closing FROM sums
)
SELECT data_source, strftime(m, '%Y%m') AS month, (closing - charged - adjusted + paid)::DECIMAL(28,2) AS opening,
       charged::DECIMAL(28,2) AS charged, adjusted::DECIMAL(28,2) AS adjusted, paid::DECIMAL(28,2) AS paid,
       closing::DECIMAL(28,2) AS closing
FROM closed

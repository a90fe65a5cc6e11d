-- needs: block_transaction_rows, block_transactions_conformed
WITH change_rows AS (
  SELECT DISTINCT transaction_id, src_modified_date, data_source, service_date, amount, paid_amount, paid_date, amount_type
  FROM block_transactions_conformed WHERE src_transaction_id IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1
              OR lag(amount) OVER w IS DISTINCT FROM amount
              OR lag(paid_amount) OVER w IS DISTINCT FROM paid_amount
              OR lag(paid_date) OVER w IS DISTINCT FROM paid_date
              OR lag(amount_type) OVER w IS DISTINCT FROM amount_type THEN 1 ELSE 0 END AS is_start
  FROM change_rows
  WINDOW w AS (PARTITION BY transaction_id ORDER BY src_modified_date ASC NULLS FIRST, amount ASC NULLS FIRST, paid_amount ASC NULLS FIRST, paid_date ASC NULLS FIRST, amount_type ASC NULLS FIRST, data_source ASC NULLS FIRST, service_date ASC NULLS FIRST)
), numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY transaction_id ORDER BY src_modified_date ASC NULLS FIRST, amount ASC NULLS FIRST, paid_amount ASC NULLS FIRST, paid_date ASC NULLS FIRST, amount_type ASC NULLS FIRST, data_source ASC NULLS FIRST, service_date ASC NULLS FIRST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM marked
), last_rows AS (
  SELECT *, min(src_modified_date) OVER (PARTITION BY transaction_id, version) AS valid_from,
         row_number() OVER (PARTITION BY transaction_id, version ORDER BY src_modified_date DESC NULLS LAST, amount DESC NULLS LAST, paid_amount DESC NULLS LAST, paid_date DESC NULLS LAST, amount_type DESC NULLS LAST, data_source DESC NULLS LAST, service_date DESC NULLS LAST) AS pos_from_end
  FROM numbered
)
SELECT transaction_id, data_source, service_date, amount, paid_amount, paid_date, amount_type, valid_from,
       lead(valid_from) OVER (PARTITION BY transaction_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY transaction_id ORDER BY version) IS NULL AS is_current
FROM last_rows WHERE pos_from_end = 1

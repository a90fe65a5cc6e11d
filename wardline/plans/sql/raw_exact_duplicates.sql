SELECT feed, rows, distinct_rows, rows - distinct_rows AS repeated_rows FROM (
  SELECT 'hosa_departments' AS feed, CAST(count(*) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM hosa_departments)) AS BIGINT) AS distinct_rows FROM hosa_departments
  UNION ALL SELECT 'hosb_departments', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM hosb_departments)) FROM hosb_departments
  UNION ALL SELECT 'hosa_providers', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM hosa_providers)) FROM hosa_providers
  UNION ALL SELECT 'hosb_providers', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM hosb_providers)) FROM hosb_providers
  UNION ALL SELECT 'hosa_patients', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM hosa_patients)) FROM hosa_patients
  UNION ALL SELECT 'hosb_patients', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM hosb_patients)) FROM hosb_patients
  UNION ALL SELECT 'hosa_encounters', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM hosa_encounters)) FROM hosa_encounters
  UNION ALL SELECT 'hosb_encounters', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM hosb_encounters)) FROM hosb_encounters
  UNION ALL SELECT 'hosa_transactions', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM hosa_transactions)) FROM hosa_transactions
  UNION ALL SELECT 'hosb_transactions', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM hosb_transactions)) FROM hosb_transactions
)

SELECT name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT "constraint") AS BIGINT) AS constraints,
       CAST(count(DISTINCT tag) AS BIGINT) AS tags,
       CASE WHEN count(DISTINCT "constraint") > 1 THEN 'conflict'
            WHEN count(*) > 1 THEN 'repeated' ELSE 'ok' END AS issue
FROM dq_rules GROUP BY name

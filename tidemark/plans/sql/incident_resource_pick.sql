WITH months AS (SELECT CAST(m AS DATE) AS source_period FROM range(DATE '2023-01-01', DATE '2026-04-01', INTERVAL 1 MONTH) t(m)),
cand AS (
    SELECT m.source_period, r.*
    FROM months m JOIN portal_resources r
      ON regexp_matches(r.name, '_' || strftime(m.source_period, '%Y%m') || '([^0-9]|$)')
     AND lower(r.url) LIKE '%.csv'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_period ORDER BY coalesce(last_modified, created) DESC, id) AS rn,
           count(*) OVER (PARTITION BY source_period) AS n
    FROM cand
)
SELECT source_period, id AS resource_id, trim(name) AS resource_name, url, CAST(n AS INTEGER) AS candidates
FROM ranked WHERE rn = 1

WITH months AS (SELECT CAST(m AS DATE) AS source_period FROM range(DATE '2025-01-01', DATE '2026-09-01', INTERVAL 1 MONTH) t(m)),
pubs AS (SELECT p.* FROM trip_publications p JOIN months USING (source_period)),
latest AS (SELECT source_file, max(loaded_at) AS t FROM trip_load_log WHERE status = 'LOADED' GROUP BY 1),
at_latest AS (SELECT l.source_file, l.etag FROM trip_load_log l JOIN latest x ON x.source_file = l.source_file AND x.t = l.loaded_at
              WHERE l.status = 'LOADED'),
cmp AS (
    SELECT p.source_period, p.source_file, p.etag, count(a.etag) AS loads, bool_and(a.etag = p.etag) AS same
    FROM pubs p LEFT JOIN at_latest a ON a.source_file = p.source_file GROUP BY 1, 2, 3
)
SELECT source_period, source_file,
       CASE WHEN etag IS NOT NULL AND etag <> '' AND loads > 0 AND coalesce(same, false) THEN 'skipped_unchanged' ELSE 'loaded' END AS status
FROM cmp
UNION ALL
SELECT m.source_period, CAST(NULL AS VARCHAR), 'not_published' FROM months m
WHERE m.source_period NOT IN (SELECT source_period FROM pubs)

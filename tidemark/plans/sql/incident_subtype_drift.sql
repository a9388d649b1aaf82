-- Months side by side as lists of subtypes; a subtype is new if no earlier list has it.
WITH months AS (
    SELECT source_period, list(subtipo) AS events, list_distinct(list(subtipo)) AS kinds FROM ({_incident_silver}) GROUP BY 1
),
told AS (
    SELECT *, coalesce(flatten(list(kinds) OVER (ORDER BY source_period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS known,
           coalesce(lag(kinds) OVER (ORDER BY source_period), []) AS previous
    FROM months
)
SELECT source_period, len(kinds) AS subtipos, len(list_filter(kinds, lambda k: NOT list_contains(known, k))) AS nuevos,
       len(list_filter(previous, lambda k: NOT list_contains(kinds, k))) AS desaparecidos,
       round(100.0 * len(list_filter(events, lambda k: NOT list_contains(known, k))) / len(events), 3) AS pct_eventos_nuevos
FROM told

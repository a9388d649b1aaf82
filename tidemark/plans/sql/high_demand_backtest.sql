-- "As last week" against monthly thresholds learned from earlier days; volumes are compared in tenths, which are exact.
WITH p AS MATERIALIZED (
  SELECT *, CAST(date_trunc('month', fecha) AS DATE) AS test_month, lag(n_emergencias, 4) OVER (PARTITION BY canton_codigo ORDER BY fecha) AS back_4
  FROM ({_canton_daily_panel})),
months AS (SELECT DISTINCT test_month FROM p WHERE test_month >= (SELECT min(fecha) + 365 FROM p)),
thr AS MATERIALIZED (
  SELECT m.test_month, canton_codigo, dia_semana, round(10 * quantile_cont(CAST(n_emergencias AS DOUBLE), 0.9)) AS tenths
  FROM p JOIN months m ON fecha < m.test_month GROUP BY 1, 2, 3),
cases AS (
  SELECT test_month, canton_codigo, 3 AS horizon_days, isodow(fecha + 3) AS dia_semana, n_t_mas_3 AS volume, back_4 AS week_before FROM p
  UNION ALL SELECT test_month, canton_codigo, 7, isodow(fecha + 7), n_t_mas_7, n_emergencias FROM p)
SELECT test_month, horizon_days, count(*) AS cases, count(*) FILTER (10 * volume > tenths) AS positives,
       count(*) FILTER (10 * week_before > tenths) AS predicted,
       count(*) FILTER (10 * volume > tenths AND 10 * week_before > tenths) AS hits,
       hits / nullif(predicted, 0) AS precision, hits / nullif(positives, 0) AS recall
FROM cases JOIN thr USING (test_month, canton_codigo, dia_semana) WHERE volume IS NOT NULL GROUP BY 1, 2

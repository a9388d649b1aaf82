WITH p AS ({_canton_daily_panel}),
thr AS (SELECT canton_codigo, dia_semana, quantile_cont(CAST(n_emergencias AS DOUBLE), 0.9) AS umbral
        FROM p WHERE fecha <= DATE '2025-06-30' GROUP BY 1, 2)
SELECT p.canton_codigo, p.fecha, t3.umbral AS umbral_3,
       CASE WHEN p.n_t_mas_3 IS NOT NULL AND t3.umbral IS NOT NULL THEN CAST(p.n_t_mas_3 > t3.umbral AS INTEGER) END AS y_3,
       t7.umbral AS umbral_7,
       CASE WHEN p.n_t_mas_7 IS NOT NULL AND t7.umbral IS NOT NULL THEN CAST(p.n_t_mas_7 > t7.umbral AS INTEGER) END AS y_7
FROM p
LEFT JOIN thr t3 ON t3.canton_codigo = p.canton_codigo AND t3.dia_semana = isodow(p.fecha + INTERVAL 3 DAY)
LEFT JOIN thr t7 ON t7.canton_codigo = p.canton_codigo AND t7.dia_semana = isodow(p.fecha + INTERVAL 7 DAY)

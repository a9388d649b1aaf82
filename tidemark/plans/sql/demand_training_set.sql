-- Days of the panel with their labels; no training label looks past the cut-off of 2025-06-30.
SELECT p.canton_codigo, p.fecha,
       CASE WHEN p.fecha <= DATE '2025-06-23' THEN 'train' WHEN p.n_t_mas_7 IS NOT NULL THEN 'test' ELSE 'score' END AS split,
       dia_semana, mes, es_fin_de_semana, es_feriado, es_vispera_feriado, es_post_feriado, n_emergencias,
       n_lag_1, n_lag_7, n_lag_14, n_lag_28, n_media_7d, n_media_28d, y_3, y_7
FROM ({_canton_daily_panel}) p JOIN ({high_demand_label}) l USING (canton_codigo, fecha)
WHERE fecha NOT BETWEEN DATE '2025-06-24' AND DATE '2025-06-30' AND NOT es_zona_no_delimitada
  AND n_lag_28 IS NOT NULL AND n_media_28d IS NOT NULL
  AND (fecha > DATE '2025-06-30' OR NOT mes_cobertura_sospechosa)

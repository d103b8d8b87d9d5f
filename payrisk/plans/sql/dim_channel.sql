-- needs: silver
SELECT channel, CASE channel WHEN 'web' THEN 'Canal Web' WHEN 'app' THEN 'Aplicacion movil'
                               WHEN 'pos' THEN 'POS fisico' ELSE 'Canal desconocido' END AS channel_description,
       current_timestamp AS mv_created_at
FROM (SELECT DISTINCT channel FROM silver_txn WHERE channel IS NOT NULL)

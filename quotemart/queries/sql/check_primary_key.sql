SELECT data_pregao, cod_negociacao, tipo_mercado, prazo_dias_merc_termo,
       if(data_pregao IS NULL OR cod_negociacao IS NULL OR tipo_mercado IS NULL, 'null_key', 'repeated')
           AS problem,
       count(*) AS n_rows
FROM ($staged_and_waiting_quotes)
GROUP BY ALL
HAVING problem = 'null_key' OR count(*) > 1

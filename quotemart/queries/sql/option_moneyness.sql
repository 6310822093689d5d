SELECT id_pregao, cod_negociacao, options.data_pregao, spots.data_pregao AS spot_date, spot AS spot_price,
       spot / preco_exercicio AS moneyness,
       if(spot IS NULL, NULL, greatest(0, if(tipo_mercado = 70, 1, -1) * (spot - preco_exercicio)))
           ::DECIMAL(13, 2) AS intrinsic_value
FROM (SELECT * FROM stage_quotes WHERE tipo_mercado IN (70, 80) AND preco_exercicio > 0) AS options
ASOF LEFT JOIN ($spot_prices) AS spots
    ON options.cod_isin = spots.cod_isin AND options.data_pregao >= spots.data_pregao

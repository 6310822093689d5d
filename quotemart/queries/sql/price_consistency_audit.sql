WITH verdicts AS (
    SELECT id_pregao, cod_negociacao, data_pregao,
           preco_maximo < preco_minimo AS high_below_low,
           NOT high_below_low AND (preco_abertura < preco_minimo OR preco_abertura > preco_maximo)
               AS open_outside_range,
           NOT high_below_low AND (preco_medio < preco_minimo OR preco_medio > preco_maximo)
               AS average_outside_range,
           NOT high_below_low AND (preco_ultimo_negocio < preco_minimo OR preco_ultimo_negocio > preco_maximo)
               AS close_outside_range,
           preco_ultimo_negocio <= 0 AS close_not_positive,
           preco_melhor_oferta_venda > 0 AND preco_melhor_oferta_compra > preco_melhor_oferta_venda
               AS crossed_offers
    FROM stage_quotes
)
SELECT id_pregao, rule, cod_negociacao, data_pregao
FROM (
    UNPIVOT verdicts ON COLUMNS(* EXCLUDE (id_pregao, cod_negociacao, data_pregao))
    INTO NAME rule VALUE is_broken
)
WHERE is_broken

WITH peaks AS (
    SELECT especificacao_papel, cod_negociacao, data_pregao AS peak_date,
           preco_maximo / fator_cotacao AS peak_unit_price,
           (preco_maximo * 100)::HUGEINT * 1000000000000000000000000 // fator_cotacao AS exact_order
    FROM ($dated_facts)
    WHERE preco_maximo IS NOT NULL AND fator_cotacao > 0
    QUALIFY row_number() OVER (
        PARTITION BY especificacao_papel, cod_negociacao ORDER BY exact_order DESC, data_pregao) = 1
)
SELECT especificacao_papel,
       row_number() OVER (PARTITION BY especificacao_papel ORDER BY exact_order DESC, cod_negociacao)::INTEGER
           AS position,
       cod_negociacao, peak_unit_price, peak_date
FROM peaks
QUALIFY position <= 3

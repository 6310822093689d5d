SELECT DISTINCT tipo_mercado, label AS desc_tipo_mercado
FROM stage_quotes LEFT JOIN ($market_labels) AS labels(code, label) ON code = tipo_mercado
WHERE tipo_mercado IS NOT NULL

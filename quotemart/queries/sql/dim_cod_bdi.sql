SELECT DISTINCT cod_bdi, label AS desc_cod_bdi
FROM stage_quotes LEFT JOIN ($category_labels) AS labels(code, label) ON code = cod_bdi
WHERE cod_bdi IS NOT NULL

SELECT *,
       row_number() OVER (PARTITION BY nome_empresa ORDER BY n_quotes DESC, year NULLS LAST)::INTEGER
           AS position
FROM ($yearly_company_quotes)
QUALIFY position <= 5

SELECT nome_empresa, list_sum(max(n_quotes, 5))::BIGINT AS total_pregoes
FROM ($yearly_company_quotes)
GROUP BY nome_empresa
ORDER BY total_pregoes DESC, nome_empresa NULLS LAST
LIMIT 5

SELECT nome_empresa, sum(n_quotes)::BIGINT AS total_negociacoes
FROM ($yearly_company_quotes)
GROUP BY ALL
ORDER BY total_negociacoes DESC, nome_empresa NULLS LAST

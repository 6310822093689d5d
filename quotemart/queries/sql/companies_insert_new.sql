SELECT cod_negociacao, nome_empresa, false AS inserted FROM stored_companies
UNION ALL
SELECT *, true FROM ($dim_empresas) ANTI JOIN stored_companies USING (cod_negociacao)

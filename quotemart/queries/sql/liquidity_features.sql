SELECT cod_negociacao, avg(ln(volume_total_negociado)) AS log_volume,
       avg(ln(numero_negocios)) AS log_trades, avg(ln(close_price)) AS log_price
FROM ($daily_bars)
WHERE volume_total_negociado > 0 AND numero_negocios > 0
GROUP BY ALL

SELECT *, rank() OVER (PARTITION BY year ORDER BY total_volume DESC NULLS FIRST)::INTEGER AS ranking
FROM ($yearly_ticker_volume)
QUALIFY ranking <= 5

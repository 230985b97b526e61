-- needs: bars, benchmark_levels_by_date
SELECT ticker, date, close AS close_price, home_index_close, world_index_close
FROM bars
LEFT JOIN benchmark_levels_by_date USING (date)

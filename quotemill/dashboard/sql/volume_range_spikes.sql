-- needs: bars
SELECT
    ticker, date, volume, range_pct,
    volume / avg(volume) OVER before AS volume_ratio,
    range_pct / avg(range_pct) OVER before AS range_ratio
FROM (SELECT *, 100 * (high - low) / close AS range_pct FROM bars)
WINDOW before AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY bar_no > 30 AND avg(volume) OVER before > 0 AND avg(range_pct) OVER before > 0
    AND volume_ratio > 3 AND range_ratio > 2

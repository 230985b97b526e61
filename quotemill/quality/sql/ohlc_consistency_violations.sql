-- needs: bars
SELECT ticker, date, rule, open, high, low, close, volume
FROM (
    SELECT
        *,
        unnest([
            if(high < low, 'high_below_low', NULL),
            if(open > high OR open < low, 'open_outside_range', NULL),
            if(close > high OR close < low, 'close_outside_range', NULL),
            if(low <= 0, 'low_not_positive', NULL),
            if(volume >= 0, NULL, 'bad_volume')
        ]) AS rule
    FROM bars
)
WHERE rule IS NOT NULL

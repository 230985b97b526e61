-- needs: bars, index_bars
WITH paired AS (
    SELECT
        stock.ticker, index_ticker, stock.date, stock.close,
        index_bars.date AS index_date, index_bars.close AS index_close
    FROM (SELECT *, unnest(['^HOMEX', '^WRLDX']) AS index_ticker FROM bars) AS stock
    ASOF LEFT JOIN index_bars ON index_ticker = index_bars.ticker AND stock.date >= index_bars.date
),
starts AS (
    SELECT
        ticker, index_ticker,
        arg_min(close, date) AS start_close, arg_min(index_close, date) AS start_level
    FROM paired
    WHERE index_close IS NOT NULL
    GROUP BY ticker, index_ticker
)
SELECT
    ticker, index_ticker, date, index_date, index_close,
    100 * (close / start_close) / (index_close / start_level) AS relative_strength
FROM paired
LEFT JOIN starts USING (ticker, index_ticker)

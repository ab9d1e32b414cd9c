-- Index, previous close and colour of every H1 bar.
WITH ticks AS (
  SELECT seq, arg_min(symbol, recv_ts) AS symbol, arg_min(timezone('UTC', ts), recv_ts) AS ts,
         arg_min(price, recv_ts) AS price
  FROM quotes WHERE price IS NOT NULL AND price > 0 GROUP BY seq
), b AS (
  SELECT symbol, date_trunc('hour', ts) AS ts,
         first(price ORDER BY ts, seq) AS open, last(price ORDER BY ts, seq) AS close
  FROM ticks GROUP BY symbol, date_trunc('hour', ts)
)
SELECT symbol, ts,
       row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS idx,
       lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev_close,
       CASE WHEN close < open THEN 'red' WHEN close > open THEN 'green' ELSE 'doji' END AS colour
FROM b

-- Twenty-bar trailing mean candle body of H1 bars.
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
       CASE WHEN count(*) OVER w = 20 THEN avg(abs(close - open)) OVER w END AS body
FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)

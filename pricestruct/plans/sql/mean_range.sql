-- Mean high-low range over up to 100 trailing H1 bars.
WITH ticks AS (
  SELECT seq, arg_min(symbol, recv_ts) AS symbol, arg_min(timezone('UTC', ts), recv_ts) AS ts,
         arg_min(price, recv_ts) AS price
  FROM quotes WHERE price IS NOT NULL AND price > 0 GROUP BY seq
), b AS (
  SELECT symbol, date_trunc('hour', ts) AS ts, max(price) AS high, min(price) AS low
  FROM ticks GROUP BY symbol, date_trunc('hour', ts)
)
SELECT symbol, ts,
       avg(high - low) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS range100
FROM b

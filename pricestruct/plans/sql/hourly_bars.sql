-- H1 bars from clean ticks, open/close by (ts, seq), idx by ts within symbol.
WITH ticks AS (
  SELECT seq, arg_min(symbol, recv_ts) AS symbol, arg_min(timezone('UTC', ts), recv_ts) AS ts,
         arg_min(price, recv_ts) AS price
  FROM quotes WHERE price IS NOT NULL AND price > 0 GROUP BY seq
), b AS (
  SELECT symbol, date_trunc('hour', ts) AS ts,
         first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, seq) AS close, count(*) AS volume
  FROM ticks GROUP BY symbol, date_trunc('hour', ts)
)
SELECT symbol, ts, ts + INTERVAL 1 HOUR AS end_ts,
       row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS idx,
       open, high, low, close, volume
FROM b

-- Range of the symbol's previous UTC day with bars, per H1 bar.
WITH ticks AS (
  SELECT seq, arg_min(symbol, recv_ts) AS symbol, arg_min(timezone('UTC', ts), recv_ts) AS ts,
         arg_min(price, recv_ts) AS price
  FROM quotes WHERE price IS NOT NULL AND price > 0 GROUP BY seq
), b AS (
  SELECT symbol, date_trunc('hour', ts) AS ts, max(price) AS high, min(price) AS low
  FROM ticks GROUP BY symbol, date_trunc('hour', ts)
), d AS (
  SELECT symbol, CAST(ts AS DATE) AS day, max(high) - min(low) AS rng FROM b GROUP BY 1, 2
), p AS (
  SELECT symbol, day, lag(day) OVER w AS prev_day, lag(rng) OVER w AS prev_range
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY day)
)
SELECT b.symbol, b.ts, p.prev_day, p.prev_range
FROM b JOIN p ON b.symbol = p.symbol AND CAST(b.ts AS DATE) = p.day

-- H1 bars rolled up to 4-hour and daily bars.
WITH ticks AS (
  SELECT seq, arg_min(symbol, recv_ts) AS symbol, arg_min(timezone('UTC', ts), recv_ts) AS ts,
         arg_min(price, recv_ts) AS price
  FROM quotes WHERE price IS NOT NULL AND price > 0 GROUP BY seq
), h1 AS (
  SELECT symbol, date_trunc('hour', ts) AS ts,
         first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, seq) AS close, count(*) AS volume
  FROM ticks GROUP BY symbol, date_trunc('hour', ts)
), tagged AS (
  SELECT '4 hours' AS timeframe, time_bucket(INTERVAL 4 HOUR, ts) AS bts, INTERVAL 4 HOUR AS span, * FROM h1
  UNION ALL
  SELECT '1 day' AS timeframe, date_trunc('day', ts) AS bts, INTERVAL 1 DAY AS span, * FROM h1
)
SELECT timeframe, symbol, bts AS ts, bts + any_value(span) AS end_ts,
       first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ts) AS close, sum(volume)::BIGINT AS volume
FROM tagged GROUP BY timeframe, symbol, bts

-- Three-bar swing highs and lows of H1 bars.
WITH ticks AS (
  SELECT seq, arg_min(symbol, recv_ts) AS symbol, arg_min(timezone('UTC', ts), recv_ts) AS ts,
         arg_min(price, recv_ts) AS price
  FROM quotes WHERE price IS NOT NULL AND price > 0 GROUP BY seq
), b AS (
  SELECT symbol, date_trunc('hour', ts) AS ts, max(price) AS high, min(price) AS low
  FROM ticks GROUP BY symbol, date_trunc('hour', ts)
), n AS (
  SELECT *, row_number() OVER w - 1 AS idx,
         lag(high) OVER w AS ph, lead(high) OVER w AS nh,
         lag(low) OVER w AS pl, lead(low) OVER w AS nl,
         lead(ts) OVER w + INTERVAL 1 HOUR AS known_ts
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, idx, 'high' AS kind, ts, known_ts, high AS price FROM n WHERE high > ph AND high > nh
UNION ALL
SELECT symbol, idx, 'low' AS kind, ts, known_ts, low AS price FROM n WHERE low < pl AND low < nl

-- Ten-bar simple average true range of H1 bars.
WITH ticks AS (
  SELECT seq, arg_min(symbol, recv_ts) AS symbol, arg_min(timezone('UTC', ts), recv_ts) AS ts,
         arg_min(price, recv_ts) AS price
  FROM quotes WHERE price IS NOT NULL AND price > 0 GROUP BY seq
), b AS (
  SELECT symbol, date_trunc('hour', ts) AS ts, max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, seq) AS close
  FROM ticks GROUP BY symbol, date_trunc('hour', ts)
), t AS (
  SELECT symbol, ts,
         CASE WHEN lag(close) OVER w IS NULL THEN high - low
              ELSE greatest(high, lag(close) OVER w) - least(low, lag(close) OVER w) END AS tr
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, ts, tr,
       CASE WHEN count(*) OVER w10 = 10 THEN avg(tr) OVER w10 END AS atr
FROM t WINDOW w10 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)

-- Clean ticks: one row per distinct seq with a positive price.
SELECT seq, arg_min(symbol, recv_ts) AS symbol, arg_min(timezone('UTC', ts), recv_ts) AS ts,
       arg_min(price, recv_ts) AS price, arg_min_null(bid, recv_ts) AS bid, arg_min_null(ask, recv_ts) AS ask,
       arg_min_null(volume, recv_ts) AS volume
FROM quotes
WHERE price IS NOT NULL AND price > 0
GROUP BY seq

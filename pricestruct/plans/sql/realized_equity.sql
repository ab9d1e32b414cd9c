-- Daily realized equity per symbol and strategy from 10,000 capital.
WITH d AS (SELECT DISTINCT * FROM deal_history),
c AS (
  SELECT symbol, strategy, CAST(timezone('UTC', ts) AS DATE) AS day, profit + commission + swap AS net
  FROM d WHERE leg IN ('out', 'inout') AND strategy IS NOT NULL
), g AS (
  SELECT symbol, strategy, day, CAST(sum(net) AS DECIMAL(18, 2)) AS day_net FROM c GROUP BY 1, 2, 3
)
SELECT symbol, strategy, day, day_net,
       CAST(10000 + sum(day_net) OVER (PARTITION BY symbol, strategy ORDER BY day) AS DECIMAL(18, 2)) AS equity
FROM g

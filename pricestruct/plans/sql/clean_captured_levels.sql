-- Each symbol's repaired, rounded, distinct manual levels, ascending.
WITH e AS (SELECT DISTINCT * FROM level_edits WHERE op = 'add'),
p AS (
  SELECT symbol,
         CASE WHEN captured_a > 1e9 AND captured_b > 0 AND captured_b < 1e9 THEN captured_b ELSE captured_a END AS px
  FROM e
), v AS (
  SELECT DISTINCT symbol, round(px, 5) AS price FROM p WHERE px > 0 AND px < 1e9
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY price) AS INTEGER) AS ord, price FROM v

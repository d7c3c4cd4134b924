-- Flows whose price has a modified z-score beyond 3.5 within its product and year.
WITH f AS (
  SELECT year, exporter, importer, product, value, quantity, round(ln(value) - ln(quantity), 9) AS u
  FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND product IS NOT NULL
    AND isfinite(value) AND value > 0 AND isfinite(quantity) AND quantity > 0
),
m AS (SELECT *, median(u) OVER g AS m, count(*) OVER g AS n FROM f WINDOW g AS (PARTITION BY year, product)),
d AS (SELECT *, median(abs(u - m)) OVER (PARTITION BY year, product) AS d FROM m)
SELECT year, exporter, importer, product, value, quantity, exp(m) AS usual_unit_value, 0.6745 * (u - m) / d AS score
FROM d WHERE n >= 10 AND d > 0 AND abs(0.6745 * (u - m) / d) > 3.5

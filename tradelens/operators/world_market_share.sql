-- Each exporter's share of world exports of each product per year.
WITH t AS (
  SELECT year, product, exporter AS country, sum(value) AS total_exported_value
  FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND exporter IS NOT NULL AND product IS NOT NULL
    AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
  GROUP BY ALL
),
w AS (SELECT year, product, sum(total_exported_value) AS world_value FROM t GROUP BY ALL)
SELECT t.year, t.product, t.country, t.total_exported_value, w.world_value,
       CASE WHEN w.world_value <> 0 THEN t.total_exported_value / w.world_value END AS share
FROM t JOIN w USING (year, product)

-- The ten largest exporters of each year and their share of world exports.
WITH t AS (
  SELECT year, exporter AS country, sum(value) AS total_exported_value
  FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND exporter IS NOT NULL
    AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
  GROUP BY year, exporter
),
r AS (
  SELECT *, total_exported_value / sum(total_exported_value) OVER (PARTITION BY year) AS world_share,
         row_number() OVER (PARTITION BY year ORDER BY total_exported_value DESC, country) AS rn
  FROM t
)
SELECT year, CAST(rn AS INTEGER) AS rank, country, total_exported_value, world_share
FROM r WHERE rn <= 10

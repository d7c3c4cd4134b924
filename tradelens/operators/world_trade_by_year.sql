-- World exports and imports per year and the gap between them.
WITH t AS (
  SELECT year, count(*) AS flows,
         coalesce(sum(value) FILTER (WHERE exporter IS NOT NULL AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))), 0.0) AS total_exported_value,
         coalesce(sum(value) FILTER (WHERE importer IS NOT NULL AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))), 0.0) AS total_imported_value
  FROM trade_flows WHERE revision = 'HS17' AND year IS NOT NULL GROUP BY year
)
SELECT year, flows, total_exported_value, total_imported_value,
       total_exported_value - total_imported_value AS gap
FROM t

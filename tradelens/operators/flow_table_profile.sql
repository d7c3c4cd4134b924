-- Completeness profile of the fact table per revision and year.
SELECT revision, year, count(*) AS rows,
       count(*) FILTER (WHERE exporter IS NULL) AS null_exporter,
       count(*) FILTER (WHERE importer IS NULL) AS null_importer,
       count(*) FILTER (WHERE product IS NULL) AS null_product,
       count(*) FILTER (WHERE value IS NULL) AS null_value,
       count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
       count(*) FILTER (WHERE (CAST(value AS VARCHAR) IN ('nan', '-nan'))) AS nan_values,
       count(*) FILTER (WHERE exporter = importer) AS self_trade,
       count(DISTINCT exporter) AS exporters, count(DISTINCT importer) AS importers,
       count(DISTINCT product) AS products,
       coalesce(sum(value) FILTER (WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))), 0.0) AS total_value
FROM trade_flows GROUP BY revision, year

-- Each country's exports under HS12 and HS17, 2017 to 2023.
SELECT year, exporter AS country,
       coalesce(sum(value) FILTER (WHERE revision = 'HS12'), 0.0) AS exports_old,
       coalesce(sum(value) FILTER (WHERE revision = 'HS17'), 0.0) AS exports_new,
       coalesce(sum(value) FILTER (WHERE revision = 'HS17'), 0.0)
         - coalesce(sum(value) FILTER (WHERE revision = 'HS12'), 0.0) AS difference
FROM trade_flows
WHERE revision IN ('HS12', 'HS17') AND year BETWEEN 2017 AND 2023 AND exporter IS NOT NULL
  AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
GROUP BY year, exporter

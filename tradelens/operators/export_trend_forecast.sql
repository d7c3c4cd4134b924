-- Least-squares line through each exporter's yearly totals and its 2024 value.
WITH t AS (
  SELECT exporter AS country, year, sum(value) AS y
  FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND exporter IS NOT NULL
    AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
  GROUP BY ALL
),
m AS (SELECT country, count(*) AS n, avg(year) AS mx, avg(y) AS my FROM t GROUP BY country),
s AS (
  SELECT m.country, m.n, m.mx, m.my,
         sum((t.year - m.mx) * (t.y - m.my)) / sum((t.year - m.mx) * (t.year - m.mx)) AS slope
  FROM t JOIN m USING (country) GROUP BY m.country, m.n, m.mx, m.my
)
SELECT country, n AS years, slope, my + slope * (2024 - mx) AS forecast FROM s WHERE n >= 2

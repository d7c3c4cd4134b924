-- Flow keys added, removed or revised between the two HS17 releases.
WITH l AS (
  SELECT archive, member, line_no, arg_min(line, (landed_at, line)) AS line
  FROM landed_lines
  WHERE archive IN ('raw/HS17/BACI_HS17_V202501.zip', 'raw/HS17/BACI_HS17_V202502.zip') AND member NOT LIKE '%/%'
    AND starts_with(member, 'BACI') AND suffix(member, '.csv')
  GROUP BY archive, member, line_no
),
p AS (
  SELECT archive, member, line_no, line, list_transform(
           regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN x = '' THEN NULL
                          WHEN length(x) >= 2 AND starts_with(x, '"') AND suffix(x, '"')
                          THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                          ELSE x END) AS f
  FROM l WHERE line_no <> 1 AND line <> ''
),
fl AS (
  SELECT archive, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS exporter,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS importer,
         f[4] AS product,
         (CASE WHEN regexp_full_match(f[5], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(f[5]) AS DOUBLE) WHEN regexp_full_match(f[5], '\s*[+-]?NaN\s*') THEN 'NaN'::DOUBLE WHEN regexp_full_match(f[5], '\s*-(Inf|Infinity)\s*') THEN '-inf'::DOUBLE WHEN regexp_full_match(f[5], '\s*\+?(Inf|Infinity)\s*') THEN 'inf'::DOUBLE END) * 1000 AS value,
         CASE WHEN regexp_full_match(f[6], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(f[6]) AS DOUBLE) WHEN regexp_full_match(f[6], '\s*[+-]?NaN\s*') THEN 'NaN'::DOUBLE WHEN regexp_full_match(f[6], '\s*-(Inf|Infinity)\s*') THEN '-inf'::DOUBLE WHEN regexp_full_match(f[6], '\s*\+?(Inf|Infinity)\s*') THEN 'inf'::DOUBLE END AS quantity,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS year
  FROM p
),
o AS (SELECT year, exporter, importer, product, sum(value) AS v, true AS present FROM fl WHERE archive = 'raw/HS17/BACI_HS17_V202501.zip' GROUP BY ALL),
n AS (SELECT year, exporter, importer, product, sum(value) AS v, true AS present FROM fl WHERE archive = 'raw/HS17/BACI_HS17_V202502.zip' GROUP BY ALL),
j AS (
  SELECT coalesce(o.year, n.year) AS year, coalesce(o.exporter, n.exporter) AS exporter,
         coalesce(o.importer, n.importer) AS importer, coalesce(o.product, n.product) AS product,
         o.v AS old_value, n.v AS new_value, o.present IS NULL AS o_missing, n.present IS NULL AS n_missing
  FROM o FULL OUTER JOIN n
    ON o.year IS NOT DISTINCT FROM n.year AND o.exporter IS NOT DISTINCT FROM n.exporter
   AND o.importer IS NOT DISTINCT FROM n.importer AND o.product IS NOT DISTINCT FROM n.product
)
SELECT year, exporter, importer, product,
  CASE WHEN o_missing THEN 'added' WHEN n_missing THEN 'removed' ELSE 'changed' END AS status,
  old_value, new_value
FROM j
WHERE o_missing OR n_missing
   OR (old_value IS NULL) <> (new_value IS NULL)
   OR (old_value IS NOT NULL AND new_value IS NOT NULL AND (
        (CAST(old_value AS VARCHAR) IN ('nan', '-nan')) <> (CAST(new_value AS VARCHAR) IN ('nan', '-nan'))
        OR (NOT (CAST(old_value AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(new_value AS VARCHAR) IN ('nan', '-nan')) AND old_value <> new_value
            AND (isinf(old_value) OR isinf(new_value)
                 OR abs(old_value - new_value) > 1e-9 * greatest(abs(old_value), abs(new_value))))))

-- Each flow key's value through the HS17 releases, one row per unchanged run.
WITH r AS (
  SELECT release, arg_min(path, (-epoch_us(landed_at), path)) AS path
  FROM release_archives
  WHERE revision = 'HS17' AND status = 'ok' AND regexp_full_match(release, '[0-9]{4}0[123][bc]?')
  GROUP BY release
),
place AS (SELECT *, row_number() OVER (ORDER BY release) AS pos FROM r),
l AS (
  SELECT archive, member, line_no, arg_min(line, (landed_at, line)) AS line
  FROM landed_lines
  WHERE archive IN (SELECT path FROM r) AND member NOT LIKE '%/%'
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
s AS (
  SELECT year, exporter, importer, product, pos, sum(value) AS v
  FROM fl JOIN place ON place.path = fl.archive GROUP BY ALL
),
before AS (
  SELECT *, lag(pos) OVER w AS last_at, lag(v) OVER w AS last_v,
         CAST(v AS VARCHAR) IN ('nan', '-nan') AS is_nan, CAST(lag(v) OVER w AS VARCHAR) IN ('nan', '-nan') AS was_nan
  FROM s WINDOW w AS (PARTITION BY year, exporter, importer, product ORDER BY pos)
),
marked AS (
  SELECT *, CASE WHEN last_at IS DISTINCT FROM pos - 1 THEN 1
                 WHEN v IS NULL AND last_v IS NULL OR is_nan AND was_nan THEN 0
                 WHEN v IS NULL OR last_v IS NULL OR is_nan OR was_nan THEN 1
                 WHEN v = last_v THEN 0
                 WHEN isinf(v) OR isinf(last_v) OR abs(v - last_v) > 1e-9 * greatest(abs(v), abs(last_v)) THEN 1
                 ELSE 0 END AS starts
  FROM before
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY year, exporter, importer, product ORDER BY pos) AS run FROM marked
),
spans AS (
  SELECT year, exporter, importer, product, run, min(pos) AS first_at, max(pos) AS last_at
  FROM runs GROUP BY ALL
)
SELECT spans.year, spans.exporter, spans.importer, spans.product, runs.v AS value,
       f.release AS from_release, u.release AS until_release
FROM spans JOIN runs ON runs.pos = spans.first_at AND runs.run = spans.run AND runs.year IS NOT DISTINCT FROM spans.year
  AND runs.exporter IS NOT DISTINCT FROM spans.exporter AND runs.importer IS NOT DISTINCT FROM spans.importer
  AND runs.product IS NOT DISTINCT FROM spans.product
JOIN place f ON f.pos = spans.first_at LEFT JOIN place u ON u.pos = spans.last_at + 1

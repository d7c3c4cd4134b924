-- The archive's product list with each product's label.
WITH l AS (
  SELECT archive, member, line_no, arg_min(line, (landed_at, line)) AS line
  FROM landed_lines
  WHERE archive = 'raw/HS17/BACI_HS17_V202501.zip' AND member NOT LIKE '%/%'
    AND starts_with(member, 'product_codes_') AND suffix(member, '.csv')
  GROUP BY archive, member, line_no
),
h AS (
  SELECT member, list_transform(
           regexp_extract_all(regexp_replace(line, '^\x{FEFF}', ''), '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND suffix(x, '"')
                          THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS names
  FROM l WHERE line_no = 1
),
p AS (
  SELECT member, list_transform(
           regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN x = '' THEN NULL
                          WHEN length(x) >= 2 AND starts_with(x, '"') AND suffix(x, '"')
                          THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                          ELSE x END) AS f
  FROM l WHERE line_no <> 1 AND line <> ''
),
r AS (
  SELECT CASE WHEN list_position(h.names, 'code') > 0 THEN p.f[list_position(h.names, 'code')] END AS code,
       CASE WHEN list_position(h.names, 'description') > 0 THEN p.f[list_position(h.names, 'description')] END AS description
  FROM p LEFT JOIN h USING (member)
)
SELECT code, description, CASE WHEN code IS NULL AND description IS NULL THEN NULL WHEN description IS NULL THEN code WHEN code IS NULL THEN description ELSE code || ': ' || description END AS HS_code FROM r

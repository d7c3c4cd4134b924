-- Top-level CSV members of the 202501 HS17 archive with line counts.
SELECT archive, member, count(DISTINCT line_no) AS lines,
       arg_min(line, (landed_at, line)) FILTER (WHERE line_no = 1) AS first_line
FROM landed_lines
WHERE archive = 'raw/HS17/BACI_HS17_V202501.zip' AND member NOT LIKE '%/%'
  AND suffix(member, '.csv')
GROUP BY archive, member

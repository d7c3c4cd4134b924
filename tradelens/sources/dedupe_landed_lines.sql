-- One row per archive line: the earliest-landed copy and the number of copies.
SELECT archive, member, line_no,
       arg_min(line, (landed_at, line)) AS line, min(landed_at) AS landed_at, count(*) AS copies
FROM landed_lines GROUP BY archive, member, line_no

-- Per archive member: distinct lines, re-landed copies, first and last landing.
SELECT archive, member, count(DISTINCT line_no) AS lines, count(*) - count(DISTINCT line_no) AS copies,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landed_lines GROUP BY archive, member

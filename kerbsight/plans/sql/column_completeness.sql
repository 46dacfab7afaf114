-- The gaps of each source column.
-- uses: judged_rows
SELECT
    source_name,
    cell[1] AS column_name,
    count(*) AS row_count,
    count(*) FILTER (cell[2] IS NULL) AS null_count,
    count(*) FILTER (cell[2] LIKE '%nan') AS nan_count,
    count(*) FILTER (gap_count = 1 AND (cell[2] IS NULL OR cell[2] LIKE '%nan')) AS sole_gap_count
FROM (SELECT source_name, gap_count, unnest(cells) AS cell FROM judged_rows)
GROUP BY ALL

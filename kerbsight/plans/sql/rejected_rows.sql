-- The raw rows that cleaning discards.
-- uses: judged_rows
SELECT source_name, row_no, road_segment_id, observed_at, reason
FROM judged_rows
WHERE reason IS NOT NULL

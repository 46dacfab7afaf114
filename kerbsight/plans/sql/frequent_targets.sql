-- The 100 segment numbers with the most valid requests.
-- uses: checked_requests
SELECT
    segment_number AS road_segment_id,
    count(*) AS estimated_requests,
    (row_number() OVER (ORDER BY count(*) DESC, segment_number))::INTEGER AS rank_no
FROM checked_requests
WHERE problem IS NULL AND segment_number IS NOT NULL
GROUP BY segment_number
QUALIFY rank_no <= 100

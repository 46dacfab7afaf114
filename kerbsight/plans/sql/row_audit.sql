-- The rows left after each stage.
-- uses: judged_rows, training_table
WITH stages AS (
    SELECT source_name, stage
    FROM unnest(['groundtruth', 'road_features', 'weather_features']) AS sources (source_name),
        unnest(['raw', 'complete', 'clean', 'valid']) AS stages (stage)
    WHERE source_name <> 'road_features' OR stage <> 'valid'
)
SELECT
    source_name,
    stage,
    count(cells) FILTER (
        reason IS NULL
        OR stage = 'raw'
        OR stage = 'complete' AND reason <> 'incomplete'
        OR stage = 'clean' AND reason LIKE '%out_of_range'
    ) AS row_count
FROM stages LEFT JOIN judged_rows USING (source_name)
GROUP BY source_name, stage
UNION ALL
SELECT 'training_table', 'with_roads', count(*)
FROM valid_observations JOIN valid_roads USING (road_segment_id)
UNION ALL
SELECT 'training_table', 'final', count(*) FROM training_table

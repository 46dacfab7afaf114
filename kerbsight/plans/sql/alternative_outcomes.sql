-- Alternatives from the history before May 2025, against the counts of the requested hour.
-- uses: checked_requests, labelled_rows
WITH asked AS (FROM checked_requests WHERE wall_time >= '2025-05-01'),
profile AS (
    SELECT
        road_segment_id, hour, day_of_week,
        sum(is_occupied) / count(*) AS historical_occupancy_ratio
    FROM labelled_rows
    WHERE observed_at < '2025-05-01'
    GROUP BY ALL
),
entries AS (
    SELECT
        wall_time,
        unnest(top_alternatives) AS entry,
        generate_subscripts(top_alternatives, 1)::INTEGER AS rank_no
    FROM (${answers}) JOIN asked USING (request_id)
),
compared AS (
    SELECT
        *,
        (
            SELECT avg((available = 0)::INTEGER)
            FROM valid_observations
            WHERE road_segment_id = entry.road_segment_id::BIGINT
                AND date_trunc('hour', observed_at) = date_trunc('hour', wall_time)
        ) AS outcome
    FROM entries
)
SELECT
    rank_no,
    count(*) AS listings,
    count(outcome) AS observed_listings,
    avg(entry.occupancy_probability) FILTER (outcome IS NOT NULL) AS stated_share,
    avg(outcome) AS full_share
FROM compared
GROUP BY rank_no

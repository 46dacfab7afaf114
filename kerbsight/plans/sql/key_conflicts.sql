-- The keys with several valid rows.
-- uses: judged_rows
WITH kept_cells AS (
    SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
    FROM judged_rows
    WHERE reason IS NULL
),
differing AS (
    SELECT source_name, road_segment_id, observed_at, place, cell[1] AS name, count(*) AS variants
    FROM kept_cells
    GROUP BY ALL
    HAVING count(DISTINCT cell[2]) > 1
)
SELECT
    source_name, road_segment_id, observed_at, variants,
    string_agg(name, ',' ORDER BY place) AS differing_columns
FROM differing
GROUP BY ALL

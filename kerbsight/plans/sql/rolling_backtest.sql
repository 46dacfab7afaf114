-- Each month scored with a profile that is rebuilt from all rows before it.
-- uses: labelled_rows
WITH dated AS (
    SELECT *, date_trunc('month', observed_at)::DATE AS month_start FROM labelled_rows
),
profiles AS (
    SELECT
        month_start, road_segment_id, hour, day_of_week,
        count(*) AS row_count, sum(is_occupied) / count(*) AS ratio
    FROM (SELECT DISTINCT month_start FROM dated) JOIN labelled_rows ON observed_at < month_start
    GROUP BY ALL
),
histories AS (
    SELECT month_start, sum(row_count)::BIGINT AS history_rows FROM profiles GROUP BY month_start
),
scored AS (
    SELECT month_start, is_occupied, ratio, coalesce(ratio, 0.5) AS score
    FROM dated LEFT JOIN profiles USING (month_start, road_segment_id, hour, day_of_week)
),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM scored
    WINDOW by_score AS (PARTITION BY month_start ORDER BY score)
)
SELECT
    month_start,
    history_rows,
    count(*) AS test_rows,
    count(*) FILTER (ratio IS NULL) AS fallback_rows,
    (sum(midrank * is_occupied) - sum(is_occupied) * (sum(is_occupied) + 1) / 2)
        / nullif(sum(is_occupied) * sum(1 - is_occupied), 0) AS auc,
    avg((score - is_occupied) ** 2) AS brier
FROM ranked JOIN histories USING (month_start)
GROUP BY month_start, history_rows

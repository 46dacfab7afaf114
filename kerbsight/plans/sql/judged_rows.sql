-- Every raw row with the reason for which cleaning discards it, if any.
-- uses: source_rows
SELECT
    *,
    len([cell FOR cell IN cells IF cell[2] IS NULL OR cell[2] LIKE '%nan']) AS gap_count,
    CASE
        WHEN gap_count > 0 THEN 'incomplete'
        WHEN row_number() OVER (PARTITION BY source_name, cells ORDER BY row_no) > 1
            THEN 'duplicate'
        ELSE range_problem
    END AS reason
FROM source_rows

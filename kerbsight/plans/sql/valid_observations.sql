-- The complete, distinct counts that lie within their capacity.
SELECT DISTINCT * EXCLUDE (row_no)
FROM groundtruth
WHERE COLUMNS(*) IS NOT NULL
    AND occupied BETWEEN 0 AND max_capacity
    AND available BETWEEN 0 AND max_capacity

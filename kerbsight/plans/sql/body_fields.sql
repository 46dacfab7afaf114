-- The three fields of every distinct message, unless its JSON is unusable.
WITH objects AS (
    SELECT DISTINCT
        message_id, received_at, if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS body
    FROM request_bodies
),
judged AS (
    SELECT
        *,
        CASE
            WHEN body IS NULL THEN 'bad_json'
            WHEN json_type(body, '$.road_segment_id') <> 'VARCHAR'
                OR json_type(body, '$.timestamp') <> 'VARCHAR'
                OR json_type(body, '$.driver_profile') <> 'VARCHAR' THEN 'bad_type'
        END AS body_problem,
        if(body_problem IS NULL, body, NULL) AS usable
    FROM objects
)
SELECT
    message_id,
    received_at,
    usable ->> '$.road_segment_id' AS road_segment_id,
    usable ->> '$.timestamp' AS requested_time,
    usable ->> '$.driver_profile' AS driver_profile,
    body_problem
FROM judged

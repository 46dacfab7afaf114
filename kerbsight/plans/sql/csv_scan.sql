-- Every data line, with its typed values if all of its fields fit.
-- uses: csv_fields
WITH well_formed AS (
    SELECT line_id, map_from_entries(list((column_name, text))) AS texts
    FROM csv_fields
    GROUP BY line_id
    HAVING bool_and(fits_schema)
)
SELECT
    line_id,
    feed,
    texts IS NOT NULL AS well_formed,
    texts['road_segment_id']::BIGINT AS road_segment_id,
    texts['observed_at']::TIMESTAMP AS observed_at,
    texts['max_capacity']::INTEGER AS max_capacity,
    texts['occupied']::INTEGER AS occupied,
    texts['available']::INTEGER AS available,
    texts['commercial']::DOUBLE AS commercial,
    texts['residential']::DOUBLE AS residential,
    texts['transportation']::DOUBLE AS transportation,
    texts['schools']::DOUBLE AS schools,
    texts['eventsites']::DOUBLE AS eventsites,
    texts['restaurant']::DOUBLE AS restaurant,
    texts['shopping']::DOUBLE AS shopping,
    texts['office']::DOUBLE AS office,
    texts['supermarket']::DOUBLE AS supermarket,
    texts['num_off_street_parking']::DOUBLE AS num_off_street_parking,
    texts['off_street_capa']::DOUBLE AS off_street_capa,
    texts['temp_c']::DOUBLE AS temp_c,
    texts['windspeed_kmph']::DOUBLE AS windspeed_kmph,
    texts['precip_mm']::DOUBLE AS precip_mm
FROM source_lines LEFT JOIN well_formed USING (line_id)
WHERE line_no <> 1 AND raw_line <> ''
    AND feed IN ('groundtruth', 'road_features', 'weather_features')

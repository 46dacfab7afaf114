-- Every known segment in every requested slot, with the default weather and road values.
-- uses: checked_requests, occupancy_profile
WITH profile AS (FROM occupancy_profile),
slots AS (SELECT DISTINCT hour, day_of_week, month FROM checked_requests WHERE problem IS NULL)
SELECT
    road_segment_id,
    score AS historical_occupancy_ratio,
    hour,
    day_of_week,
    month,
    21::DOUBLE AS temp_c,
    12::DOUBLE AS windspeed_kmph,
    0::DOUBLE AS precip_mm,
    1::DOUBLE AS commercial,
    1::DOUBLE AS residential,
    0::DOUBLE AS transportation,
    0::DOUBLE AS schools,
    0::DOUBLE AS eventsites,
    0::DOUBLE AS restaurant,
    0::DOUBLE AS shopping,
    0::DOUBLE AS office,
    0::DOUBLE AS supermarket,
    1::DOUBLE AS num_off_street_parking,
    50::DOUBLE AS off_street_capa
FROM (${week_scores}) JOIN slots USING (hour, day_of_week)

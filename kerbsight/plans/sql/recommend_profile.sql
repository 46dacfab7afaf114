-- Every request answered from the occupancy profile.
-- uses: checked_requests, occupancy_profile
WITH asked AS (FROM checked_requests), profile AS (FROM occupancy_profile)
FROM (${answers})

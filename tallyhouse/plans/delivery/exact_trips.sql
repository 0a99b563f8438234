-- Delivered runs with the distance as a whole number of 10^-20 km, so that it can be divided exactly. A distance that
-- is too large for that is an error here, not a null.
SELECT *, replace(distance::VARCHAR::DECIMAL(38, 20)::VARCHAR, '.', '')::HUGEINT AS units
FROM (${delivery/clean_runs})
WHERE cancellation = ''

-- The wards whose centre is known.
SELECT * FROM wards
WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude <> 0 OR latitude <> 0)

-- Lowest facility id named like the default clinic, ignoring case and trailing spaces.
SELECT CAST(min(location_id) AS BIGINT) AS location_id
FROM facility WHERE lower(rtrim(name)) = 'riverbend sub-county clinic'

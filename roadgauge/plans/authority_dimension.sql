-- Each authority with the regions that its area lists under its region code.
SELECT
    nullif(local_authority_ons_code, '') AS local_authority_ons_code,
    nullif(local_authority_name, '') AS local_authority_name,
    region_ons_code,
    nullif(region_name, '') AS region_name
FROM area_authorities JOIN area_regions USING (area, region_ons_code)
WHERE region_ons_code <> ''

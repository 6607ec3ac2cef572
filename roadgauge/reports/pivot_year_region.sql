-- The regional report with a column per region.
-- needs: traffic_by_region_year_class
SELECT
    year,
    sum(total) FILTER (region_name = 'Brackenmoor')::BIGINT AS brackenmoor,
    sum(total) FILTER (region_name = 'Coldharrow')::BIGINT AS coldharrow,
    sum(total) FILTER (region_name = 'Fenbury')::BIGINT AS fenbury,
    sum(total) FILTER (region_name = 'Glenmarrow')::BIGINT AS glenmarrow,
    sum(total) FILTER (region_name = 'Marldown')::BIGINT AS marldown,
    sum(total) FILTER (region_name = 'Oakhollow')::BIGINT AS oakhollow,
    sum(total) FILTER (region_name = 'Saltreach')::BIGINT AS saltreach,
    sum(total) FILTER (region_name = 'Skerrish')::BIGINT AS skerrish,
    sum(total) FILTER (region_name = 'Tarnwick')::BIGINT AS tarnwick,
    sum(total) FILTER (region_name = 'Wexmere')::BIGINT AS wexmere,
    sum(total) FILTER (coalesce(region_name, '') NOT IN (
        'Brackenmoor', 'Coldharrow', 'Fenbury', 'Glenmarrow', 'Marldown',
        'Oakhollow', 'Saltreach', 'Skerrish', 'Tarnwick', 'Wexmere'
    ))::BIGINT AS other_regions
FROM traffic_by_region_year_class
GROUP BY ALL

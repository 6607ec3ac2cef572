-- Row counts and sums of the five warehouse tables.
-- needs: weather_dimension, fact_table, date_dimension, vehicle_type_dimension, authority_dimension
SELECT
    'weathers' AS table_name, count(*) AS row_count, sum(id)::BIGINT AS id_sum,
    NULL::BIGINT AS total
FROM weather_dimension
UNION ALL
SELECT
    'facts', count(*), coalesce(sum(weather_id) + sum(date_id), 0)::BIGINT,
    coalesce(sum(count), 0)::BIGINT
FROM fact_table
UNION ALL
SELECT 'dates', count(*), sum(id)::BIGINT, NULL FROM date_dimension
UNION ALL
SELECT 'vehicle_types', count(*), sum(vehicle_type_id)::BIGINT, NULL FROM vehicle_type_dimension
UNION ALL
SELECT 'authorities', count(*), NULL, NULL FROM authority_dimension

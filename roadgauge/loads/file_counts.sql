-- Every data line of the count files as a typed row with a status.
-- needs: csv_data_lines
SELECT
    file_id, line_no, area,
    CASE
        WHEN fields IS NULL THEN 'malformed'
        WHEN list_count(numbers) < list_count(texts) THEN 'bad_number'
        ELSE 'ok'
    END AS status,
    numbers[1] AS count_point_id,
    nullif(fields[coalesce(
        list_position(names, 'local_authoirty_ons_code'),
        list_position(names, 'local_authority_ons_code')
    )], '') AS authority,
    nullif(fields[list_position(names, 'count_date')], '') AS count_date,
    numbers[2]::INT AS hour,
    numbers[3]::INT AS pedal_cycles,
    numbers[4]::INT AS two_wheeled_motor_vehicles,
    numbers[5]::INT AS cars_and_taxis,
    numbers[6]::INT AS buses_and_coaches,
    numbers[7]::INT AS lgvs,
    numbers[8]::INT AS all_hgvs,
    numbers[9]::INT AS all_motor_vehicles
FROM (
    SELECT
        *,
        list_transform(
            ['count_point_id', 'hour', 'pedal_cycles', 'two_wheeled_motor_vehicles',
             'cars_and_taxis', 'buses_and_coaches', 'lgvs', 'all_hgvs', 'all_motor_vehicles'],
            lambda name: nullif(fields[list_position(names, name)], '')
        ) AS texts,
        list_transform(texts, lambda text, i: if(
            regexp_full_match(text, '-?[0-9]+'),
            if(i = 1, try_cast(text AS BIGINT), try_cast(text AS INT)),
            NULL
        )) AS numbers
    FROM csv_data_lines
)

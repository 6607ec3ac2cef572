-- Every delivered count with its date and verdict.
SELECT
    *,
    if(
        regexp_matches(count_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND count_date NOT LIKE '0000%',
        try_cast(count_date[1:10] AS DATE),
        NULL
    ) AS count_day,
    [pedal_cycles, two_wheeled_motor_vehicles, cars_and_taxis, buses_and_coaches,
    lgvs, all_hgvs, all_motor_vehicles] AS classes,
    CASE
        WHEN coalesce(local_authoirty_ons_code, '') = '' THEN 'no_authority'
        WHEN count_day IS NULL THEN 'bad_date'
        WHEN hour IS NULL OR hour NOT BETWEEN 0 AND 23 THEN 'bad_hour'
        WHEN list_count(classes) < 7 THEN 'null_count'
        ELSE 'valid'
    END AS verdict
FROM traffic_counts

-- Every log line with its parts and status.
SELECT
    line_no, received_at,
    string_split(rtrim(value, ' '), ' ') AS tokens,
    tokens[5] AS authority,
    if(len(tokens) >= 16, array_to_string(tokens[16:], ' '), NULL) AS weather,
    string_split(tokens[7], '/') AS date_parts,
    if(
        regexp_full_match(tokens[7], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND date_parts[3] <> '0000',
        try_cast(date_parts[3] || '-' || date_parts[2] || '-' || date_parts[1] AS DATE),
        NULL
    ) AS date,
    string_split(rtrim(tokens[9], ':'), ':') AS clock,
    CASE
        WHEN len(clock) = 1 THEN 0
        WHEN regexp_full_match(clock[1], '[0-9]{1,2}') AND try_cast(clock[1] AS INT) < 24
            AND regexp_full_match(clock[2], '[0-9]{1,2}') AND try_cast(clock[2] AS INT) < 60
            THEN clock[1]::INT * 60 + clock[2]::INT
    END AS minute,
    date + to_minutes(minute) AS observed_at,
    CASE
        WHEN weather IS NULL THEN 'too_short'
        WHEN date IS NULL THEN 'bad_date'
        WHEN minute IS NULL THEN 'bad_time'
        ELSE 'ok'
    END AS status
FROM weather_log

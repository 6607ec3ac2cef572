-- The hour key and row key of each measured site and hour.
-- needs: valid_counts, text_keys
SELECT
    count_point_id, authority, count_time, hour_key,
    (word - if(word >= 2147483648, 4294967296, 0))::INT AS row_key
FROM (
    SELECT
        *,
        strftime(count_time, '%Y%m%d%H00')::BIGINT AS hour_key,
        list_transform([count_point_id, hour_key, key], lambda n:
            if(n BETWEEN -2147483648 AND 2147483647, n, xor(n, n >> 32)) & 4294967295
        ) AS blocks,
        list_transform(blocks, lambda b: b::UBIGINT * 3432918353 % 4294967296) AS scaled,
        list_transform(scaled, lambda k:
            (k * 32768 % 4294967296 + k // 131072) * 461845907 % 4294967296
        ) AS mixed,
        list_reduce([3405691582::UBIGINT] || mixed, lambda h, k:
            ((xor(h, k) * 8192 % 4294967296 + xor(h, k) // 524288) * 5 + 3864292196) % 4294967296
        ) AS state,
        xor(state, 3) AS h0,
        xor(h0, h0 // 65536) * 2246822507 % 4294967296 AS h1,
        xor(h1, h1 // 8192) * 3266489909 % 4294967296 AS h2,
        xor(h2, h2 // 65536)::BIGINT AS word
    FROM (SELECT DISTINCT count_point_id, authority, count_time FROM valid_counts)
    JOIN text_keys ON text = authority
    WHERE count_point_id IS NOT NULL
)

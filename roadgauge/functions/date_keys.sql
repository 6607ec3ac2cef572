-- The key of every delivered day, every calendar day and 1970-01-01.
-- needs: checked_counts, covered_days
SELECT date, (word - if(word >= 2147483648, 4294967296, 0))::INT AS date_id
FROM (
    SELECT
        date,
        [year(date), month(date), day(date)] AS blocks,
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
    FROM (
        SELECT count_day AS date FROM checked_counts WHERE count_day IS NOT NULL
        UNION
        SELECT date FROM covered_days
        UNION
        SELECT DATE '1970-01-01'
    )
)

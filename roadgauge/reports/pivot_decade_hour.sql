-- The decade report with a column per hour.
-- needs: traffic_by_decade_hour
SELECT
    decade,
    max(total) FILTER (hour = 0) AS h00,
    max(total) FILTER (hour = 1) AS h01,
    max(total) FILTER (hour = 2) AS h02,
    max(total) FILTER (hour = 3) AS h03,
    max(total) FILTER (hour = 4) AS h04,
    max(total) FILTER (hour = 5) AS h05,
    max(total) FILTER (hour = 6) AS h06,
    max(total) FILTER (hour = 7) AS h07,
    max(total) FILTER (hour = 8) AS h08,
    max(total) FILTER (hour = 9) AS h09,
    max(total) FILTER (hour = 10) AS h10,
    max(total) FILTER (hour = 11) AS h11,
    max(total) FILTER (hour = 12) AS h12,
    max(total) FILTER (hour = 13) AS h13,
    max(total) FILTER (hour = 14) AS h14,
    max(total) FILTER (hour = 15) AS h15,
    max(total) FILTER (hour = 16) AS h16,
    max(total) FILTER (hour = 17) AS h17,
    max(total) FILTER (hour = 18) AS h18,
    max(total) FILTER (hour = 19) AS h19,
    max(total) FILTER (hour = 20) AS h20,
    max(total) FILTER (hour = 21) AS h21,
    max(total) FILTER (hour = 22) AS h22,
    max(total) FILTER (hour = 23) AS h23
FROM traffic_by_decade_hour
GROUP BY ALL

-- uses: booked_lines
SELECT order_line_id,
       date_trunc('second', created_at + INTERVAL 330 MINUTE) AS order_line_created_at,
       order_line_created_at::DATE::TIMESTAMP AS order_line_created_date,
       date_trunc('second', local_at) AS order_date_time,
       local_at::DATE::TIMESTAMP AS order_date,
       ifnull(moved.week, year(local_at) || '/' || week(local_at)) AS order_wk,
       strftime(local_at, '%Y/%m') AS order_month,
       (DATE '2021-02-01' - ordered_at::DATE > 44)::INTEGER AS partition_date
FROM booked_lines
LEFT JOIN (VALUES (DATE '2018-12-31', '2019/1'),
                  (DATE '2019-12-30', '2019/53'),
                  (DATE '2019-12-31', '2019/53')) moved (day, week)
    ON moved.day = local_at::DATE

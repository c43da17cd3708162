-- uses: booked_lines, line_include_flag
WITH valued AS (
    SELECT rule_no AS hit, order_id, order_line_sp_paise AS value
    FROM booked_lines
    JOIN line_include_flag USING (order_line_id)
)
SELECT number::INTEGER AS rule_no,
       (SELECT count(*) FROM valued WHERE hit = number) AS line_count,
       (SELECT count(DISTINCT order_id) FROM valued WHERE hit = number) AS order_count,
       ifnull((SELECT sum(value) FROM valued WHERE hit = number), 0)::BIGINT AS matched_paise,
       ifnull((SELECT sum(value) FROM valued
               WHERE hit IS NULL OR hit = 8 OR hit > number), 0)::BIGINT AS remaining_paise
FROM generate_series(1, 17) rules (number)

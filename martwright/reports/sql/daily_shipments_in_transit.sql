-- uses: shipment_journeys
WITH trips AS (
    SELECT (started_at + INTERVAL 330 MINUTE)::DATE AS first_day,
           (SELECT min(created_at) + INTERVAL 330 MINUTE
            FROM state_transitions
            WHERE entity_id = shipment_group_id
              AND new_state IN ('SHIPMENT_DELIVERED', 'SHIPMENT_RTO')
              AND created_at >= started_at)::DATE AS last_day
    FROM shipment_journeys
),
calendar AS (
    SELECT unnest(generate_series(min(first_day), DATE '2021-01-31', INTERVAL 1 DAY))::DATE
        AS report_date
    FROM trips
)
SELECT report_date,
       count(*) FILTER (first_day = report_date) AS started,
       count(*) FILTER (last_day = report_date) AS ended,
       count(*) FILTER (ifnull(last_day > report_date, true)) AS in_transit,
       count(*) FILTER (ifnull(last_day > report_date, true) AND report_date - first_day > 7)
           AS overdue
FROM calendar
JOIN trips ON first_day <= report_date
GROUP BY ALL

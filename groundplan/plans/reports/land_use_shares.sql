WITH totals AS (
    SELECT day, district, type, sum(building_area) AS area
    FROM prepared_records
    WHERE building_area > 0
    GROUP BY day, district, type
)
SELECT day, district, type, area AS total_building_area,
       area / sum(area) OVER (PARTITION BY day, district) AS share,
       share / (sum(area) OVER (PARTITION BY day, type) / sum(area) OVER (PARTITION BY day)) AS location_quotient,
       (row_number() OVER (PARTITION BY day, district ORDER BY area DESC, type))::INTEGER AS rank
FROM totals

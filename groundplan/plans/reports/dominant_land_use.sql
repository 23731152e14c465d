SELECT district, type AS most_popular_land_type, sum(building_area) AS total_building_area
FROM prepared_records
GROUP BY district, type
QUALIFY row_number() OVER (PARTITION BY district ORDER BY sum(building_area) DESC, type) = 1
ORDER BY total_building_area, district
LIMIT 1000

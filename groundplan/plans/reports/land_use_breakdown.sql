SELECT district, type, sum(building_area) AS total_building_area
FROM prepared_records
GROUP BY district, type
ORDER BY district, total_building_area DESC, type

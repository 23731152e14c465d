SELECT district, sum(parcel_area) / nullif(sum(building_area), 0) AS area_ratio
FROM prepared_records
GROUP BY district
ORDER BY area_ratio DESC, district
LIMIT 10

WITH leaders AS (
    SELECT district, type AS most_popular_land_type, sum(building_area) AS total_building_area
    FROM prepared_records
    GROUP BY district, type
    QUALIFY row_number() OVER (PARTITION BY district ORDER BY sum(building_area) DESC, type) = 1
)
SELECT district, count(*) AS n_records, count(DISTINCT building_identifier) AS n_buildings, most_popular_land_type,
       total_building_area, sum(parcel_area) / nullif(sum(building_area), 0) AS area_ratio
FROM prepared_records JOIN leaders USING (district)
GROUP BY district, most_popular_land_type, total_building_area

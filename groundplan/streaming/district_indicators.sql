WITH records AS (
    SELECT DISTINCT * FROM prepared_records
), leaders AS (
    SELECT day, district, type AS most_popular_land_type, sum(building_area) AS total_building_area
    FROM records
    GROUP BY day, district, type
    QUALIFY row_number() OVER (PARTITION BY day, district ORDER BY sum(building_area) DESC, type) = 1
)
SELECT day, district, count(*) AS n_records, most_popular_land_type, total_building_area,
       sum(parcel_area) / nullif(sum(building_area), 0) AS area_ratio
FROM records JOIN leaders USING (day, district)
GROUP BY day, district, most_popular_land_type, total_building_area

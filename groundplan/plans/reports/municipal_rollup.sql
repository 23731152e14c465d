WITH levels AS (
    SELECT 'district' AS level, * FROM prepared_records
    UNION ALL
    SELECT 'municipal', * REPLACE (NULL AS district) FROM prepared_records
    UNION ALL
    SELECT 'all', * REPLACE (NULL AS district, NULL AS municipal) FROM prepared_records
)
SELECT day, level, municipal, district, count(*) AS n_records,
       count(DISTINCT building_identifier) AS n_buildings, count(DISTINCT parcel_identifier) AS n_parcels,
       sum(building_area) AS total_building_area, avg(num_floors) AS mean_floors
FROM levels
GROUP BY day, level, municipal, district

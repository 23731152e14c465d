WITH buildings AS (
    SELECT day, parcel_identifier, min(district) AS district, max(parcel_area) AS land,
           coalesce(max(building_area), 0) AS area, if(max(num_floors) >= 1, max(num_floors), 1) AS floors
    FROM prepared_records
    WHERE building_identifier IS NOT NULL AND parcel_identifier IS NOT NULL
    GROUP BY day, parcel_identifier, building_identifier
)
SELECT day, parcel_identifier, min(district) AS district, max(land) AS parcel_area, count(*) AS n_buildings,
       sum(area) AS built_area, sum(area * floors) AS floor_area,
       if(parcel_area > 0, built_area / parcel_area, NULL) AS coverage,
       if(parcel_area > 0, floor_area / parcel_area, NULL) AS floor_area_ratio
FROM buildings
GROUP BY day, parcel_identifier

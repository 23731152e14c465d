WITH keyed AS (
    SELECT * FROM prepared_records WHERE building_identifier IS NOT NULL AND parcel_identifier IS NOT NULL
), parcels AS (
    SELECT day, district, sum(area) AS total_parcel_area
    FROM (SELECT day, district, max(parcel_area) AS area FROM keyed GROUP BY day, district, parcel_identifier)
    GROUP BY day, district
), buildings AS (
    SELECT day, district, sum(area) AS total_building_area
    FROM (SELECT day, district, max(building_area) AS area FROM keyed GROUP BY day, district, building_identifier)
    GROUP BY day, district
)
SELECT *, total_parcel_area / nullif(total_building_area, 0) AS area_ratio,
       (row_number() OVER (PARTITION BY day ORDER BY area_ratio DESC, district))::INTEGER AS rank
FROM parcels JOIN buildings USING (day, district)

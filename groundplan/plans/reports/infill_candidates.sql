WITH buildings AS (
    SELECT parcel_identifier, min(district) AS district, max(parcel_area) AS land, max(building_area) AS area
    FROM prepared_records
    WHERE day = '20240801' AND building_identifier IS NOT NULL AND parcel_identifier IS NOT NULL
    GROUP BY parcel_identifier, building_identifier
), parcels AS (
    SELECT min(district) AS district, parcel_identifier, max(land) AS parcel_area,
           coalesce(sum(area), 0) AS built_area, parcel_area - built_area AS free_area
    FROM buildings
    GROUP BY parcel_identifier
)
SELECT district,
       (row_number() OVER (PARTITION BY district ORDER BY free_area DESC, parcel_identifier))::INTEGER AS rank,
       parcel_identifier, parcel_area, built_area, free_area
FROM parcels
WHERE free_area > 0
QUALIFY rank <= 10

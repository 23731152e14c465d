WITH kept AS (
    SELECT * FROM prepared_records
    WHERE building_identifier IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY day, building_identifier
        ORDER BY parcel_identifier DESC, geometry DESC, building_area DESC, num_floors DESC, on_parcel DESC,
                 parcel_area DESC, location_text DESC, cadastral_identifier DESC, district DESC, municipal DESC,
                 building_date DESC, type DESC
    ) = 1
)
SELECT b.day, a.type AS from_type, b.type AS to_type, count(*) AS n_buildings,
       coalesce(sum(b.building_area), 0) AS building_area, count(DISTINCT b.district) AS n_districts
FROM kept b ASOF JOIN kept a ON a.building_identifier = b.building_identifier AND b.day > a.day
WHERE a.type IS DISTINCT FROM b.type
GROUP BY b.day, a.type, b.type

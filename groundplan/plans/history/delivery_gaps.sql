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
SELECT a.building_identifier, a.district, a.day AS last_seen, b.day AS back_on, d.day AS missing_on
FROM kept a
ASOF JOIN kept b ON a.building_identifier = b.building_identifier AND a.day < b.day
JOIN (SELECT DISTINCT district, day FROM prepared_records) d
    ON d.district = a.district AND a.day < d.day AND d.day < b.day

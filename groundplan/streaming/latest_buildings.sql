WITH latest AS (
    SELECT building_identifier AS identifier,
           if(hex(r.geometry) LIKE '0103%', unhex('010600000001000000') || r.geometry, r.geometry) AS geometry,
           building_area AS area, num_floors, on_parcel, type, building_date, day AS source_day
    FROM prepared_records r
    WHERE building_identifier IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY building_identifier
        ORDER BY day DESC, parcel_identifier DESC, r.geometry DESC, building_area DESC, num_floors DESC, on_parcel DESC,
                 parcel_area DESC, location_text DESC, cadastral_identifier DESC, district DESC, municipal DESC,
                 building_date DESC, type DESC
    ) = 1
)
SELECT * FROM latest
UNION ALL
SELECT b.* EXCLUDE (synced_at), NULL FROM stored_buildings b ANTI JOIN latest USING (identifier)

WITH winners AS (
    SELECT *, if(entity = 'building', building_identifier, parcel_identifier) AS identifier,
           if(hex(geometry) LIKE '0103%', unhex('010600000001000000') || geometry, geometry) AS multipolygon,
           TIMESTAMP '2024-08-02 00:00:00' AS synced_at
    FROM (SELECT *, unnest(['building', 'parcel']) AS entity FROM prepared_records WHERE day = '20240801')
    WHERE identifier IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entity, identifier
        ORDER BY building_identifier DESC, parcel_identifier DESC, geometry DESC, building_area DESC, num_floors DESC,
                 on_parcel DESC, parcel_area DESC, location_text DESC, cadastral_identifier DESC, district DESC,
                 municipal DESC, building_date DESC, type DESC
    ) = 1
), held AS (
    SELECT 'building' AS entity, * FROM stored_buildings
    UNION ALL BY NAME
    SELECT 'parcel' AS entity, * FROM stored_parcels
)
SELECT * EXCLUDE (synced_at), synced_at
FROM (
    SELECT held.* FROM held ANTI JOIN winners USING (entity, identifier)
    UNION ALL BY NAME
    SELECT entity, identifier, multipolygon AS geometry, building_area AS area, num_floors, on_parcel, type,
           building_date, synced_at
    FROM winners WHERE entity = 'building'
    UNION ALL BY NAME
    SELECT entity, identifier, multipolygon AS geometry, parcel_area AS area, location_text, cadastral_identifier,
           district, municipal, synced_at
    FROM winners WHERE entity = 'parcel'
)

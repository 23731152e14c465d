WITH winners AS (
    SELECT entity, if(entity = 'building', building_identifier, parcel_identifier) AS identifier,
           if(entity = 'building', building_area, parcel_area) AS area,
           if(entity = 'building', type, location_text) AS label, geometry, TIMESTAMP '2024-08-02 00:00:00' AS synced_at
    FROM (SELECT *, unnest(['building', 'parcel']) AS entity FROM prepared_records WHERE day = '20240801')
    WHERE identifier IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entity, identifier
        ORDER BY building_identifier DESC, parcel_identifier DESC, geometry DESC, building_area DESC, num_floors DESC,
                 on_parcel DESC, parcel_area DESC, location_text DESC, cadastral_identifier DESC, district DESC,
                 municipal DESC, building_date DESC, type DESC
    ) = 1
), held AS (
    SELECT 'building' AS entity, identifier, area, type AS label, geometry, synced_at FROM stored_buildings
    UNION ALL
    SELECT 'parcel', identifier, area, location_text, geometry, synced_at FROM stored_parcels
)
SELECT entity, identifier, area, label,
       len(string_split(ST_AsText(ST_GeomFromWKB(geometry)), ','))::INTEGER AS n_points, synced_at
FROM (SELECT * FROM winners UNION ALL SELECT held.* FROM held ANTI JOIN winners USING (entity, identifier))

WITH held AS (
    SELECT 'building' AS entity, identifier, area, synced_at FROM stored_buildings
    UNION ALL
    SELECT 'parcel', identifier, area, synced_at FROM stored_parcels
), seen AS (
    SELECT 'building' AS entity, building_identifier AS identifier, day FROM prepared_records
    UNION ALL
    SELECT 'parcel', parcel_identifier, day FROM prepared_records
)
SELECT entity, identifier, area, synced_at, max(day) AS last_seen_day
FROM held LEFT JOIN seen USING (entity, identifier)
GROUP BY entity, identifier, area, synced_at
HAVING count(*) FILTER (day = '20240801') = 0

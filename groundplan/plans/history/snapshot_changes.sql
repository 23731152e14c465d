WITH kept AS (
    SELECT * FROM prepared_records
    WHERE building_identifier IS NOT NULL
      AND district IN (SELECT district FROM prepared_records WHERE day = '20240501')
      AND district IN (SELECT district FROM prepared_records WHERE day = '20240801')
    QUALIFY row_number() OVER (
        PARTITION BY day, building_identifier
        ORDER BY parcel_identifier DESC, geometry DESC, building_area DESC, num_floors DESC, on_parcel DESC,
                 parcel_area DESC, location_text DESC, cadastral_identifier DESC, district DESC, municipal DESC,
                 building_date DESC, type DESC
    ) = 1
)
SELECT building_identifier,
       CASE WHEN a.day IS NULL THEN 'added' WHEN b.day IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(b.district, a.district) AS district,
       CASE WHEN change = 'changed' THEN concat_ws(
           ',',
           CASE WHEN a.geometry <> b.geometry THEN 'geometry' END,
           CASE WHEN a.building_area IS DISTINCT FROM b.building_area THEN 'building_area' END,
           CASE WHEN a.num_floors IS DISTINCT FROM b.num_floors THEN 'num_floors' END,
           CASE WHEN a.on_parcel IS DISTINCT FROM b.on_parcel THEN 'on_parcel' END,
           CASE WHEN a.type IS DISTINCT FROM b.type THEN 'type' END,
           CASE WHEN a.building_date IS DISTINCT FROM b.building_date THEN 'building_date' END
       ) END AS changed_columns,
       a.building_area AS old_area, b.building_area AS new_area
FROM (SELECT * FROM kept WHERE day = '20240501') a
FULL JOIN (SELECT * FROM kept WHERE day = '20240801') b USING (building_identifier)
WHERE changed_columns IS DISTINCT FROM ''

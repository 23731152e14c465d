SELECT * REPLACE (ST_AsText(ST_GeomFromWKB(geometry)) AS geometry)
FROM (
    SELECT DISTINCT building_identifier, geometry, building_area, num_floors, on_parcel AS n_parcel, type,
           building_date, parcel_identifier, location_text, parcel_area, cadastral_identifier, municipal, district
    FROM prepared_records
    ORDER BY district, building_identifier, parcel_identifier, building_area, num_floors, n_parcel, type,
             building_date, location_text, parcel_area, cadastral_identifier, municipal, geometry
    LIMIT 100
)

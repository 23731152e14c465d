SELECT row_number() OVER (
           ORDER BY district, building_identifier, parcel_identifier, building_area, num_floors, on_parcel, type,
                    building_date, location_text, parcel_area, cadastral_identifier, municipal, geometry
       ) - 1 AS position,
       position // 100 AS page, district, building_identifier, parcel_identifier, building_area, num_floors, type
FROM (SELECT DISTINCT * EXCLUDE (day) FROM prepared_records)

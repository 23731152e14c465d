SELECT day, 'building' AS entity, building_identifier AS identifier, count(*) AS n_rows,
       count(DISTINCT (geometry, building_area, num_floors, on_parcel, type, building_date)) AS n_variants
FROM prepared_records
WHERE building_identifier IS NOT NULL
GROUP BY day, building_identifier
HAVING n_variants > 1
UNION ALL
SELECT day, 'parcel', parcel_identifier, count(*),
       count(DISTINCT (parcel_area, location_text, cadastral_identifier, district, municipal)) AS n_variants
FROM prepared_records
WHERE parcel_identifier IS NOT NULL
GROUP BY day, parcel_identifier
HAVING n_variants > 1

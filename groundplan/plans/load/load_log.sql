WITH arrivals AS (
    SELECT *, if(entity = 'building', building_identifier, parcel_identifier) AS identifier,
           if(entity = 'building', building_area, parcel_area) AS area
    FROM (SELECT *, unnest(['building', 'parcel']) AS entity FROM prepared_records)
), writes AS (
    SELECT day, entity, identifier, area
    FROM arrivals
    WHERE identifier IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY day, entity, identifier
        ORDER BY building_identifier DESC, parcel_identifier DESC, geometry DESC, building_area DESC, num_floors DESC,
                 on_parcel DESC, parcel_area DESC, location_text DESC, cadastral_identifier DESC, district DESC,
                 municipal DESC, building_date DESC, type DESC
    ) = 1
    UNION ALL
    SELECT '', 'building', identifier, area FROM stored_buildings
    UNION ALL
    SELECT '', 'parcel', identifier, area FROM stored_parcels
), spans AS (
    SELECT *, lag(day) OVER in_order AS previous_write, lead(day) OVER in_order AS next_write
    FROM writes
    WINDOW in_order AS (PARTITION BY entity, identifier ORDER BY day)
), loads AS (
    SELECT day, entity, count(*) - count(identifier) AS n_rejected FROM arrivals GROUP BY day, entity
)
SELECT l.day, l.entity,
       count(*) FILTER (s.day = l.day AND previous_write IS NULL) AS n_inserted,
       count(*) FILTER (s.day = l.day AND previous_write IS NOT NULL) AS n_updated,
       n_rejected, count(identifier) AS n_rows, sum(area) AS total_area
FROM loads l LEFT JOIN spans s ON s.entity = l.entity AND s.day <= l.day AND coalesce(next_write > l.day, true)
GROUP BY l.day, l.entity, n_rejected

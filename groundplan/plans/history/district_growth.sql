WITH stock AS (
    SELECT district, day, count(*) AS n_buildings, coalesce(sum(area), 0) AS built_area
    FROM (
        SELECT district, day, max(building_area) AS area
        FROM prepared_records
        WHERE building_identifier IS NOT NULL
        GROUP BY district, day, building_identifier
    )
    GROUP BY district, day
)
SELECT b.*, a.day AS previous_day, b.n_buildings - a.n_buildings AS building_change,
       b.built_area - a.built_area AS area_change, area_change / nullif(a.built_area, 0) AS growth_rate
FROM stock b ASOF LEFT JOIN stock a ON a.district = b.district AND b.day > a.day

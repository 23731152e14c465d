WITH spelt AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (building_area + 0 AS building_area, parcel_area + 0 AS parcel_area) FROM prepared_records)
), cells AS (
    SELECT *, column_name NOT IN ('geometry', 'building_area', 'num_floors', 'parcel_area', 'building_date') AS is_text
    FROM spelt UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (day))))
)
SELECT day, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
       if(is_text, count(*) FILTER (value LIKE ' %' OR value LIKE '% '), NULL) AS n_padded,
       if(is_text, max(length(value)), NULL)::INTEGER AS max_length
FROM cells
GROUP BY day, column_name, is_text

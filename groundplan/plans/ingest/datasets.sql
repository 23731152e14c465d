SELECT regexp_extract(path, '^(.*)/', 1, 's') AS folder, count(*) AS n_shapefiles,
       max(path) FILTER (regexp_matches(path, '(^|/)GebaeudeBauwerk\....$')) AS building_path,
       max(path) FILTER (regexp_matches(path, '(^|/)Flurstueck\....$')) AS parcel_path,
       building_path IS NOT NULL AND parcel_path IS NOT NULL AS paired
FROM raw_files
WHERE lower(ltrim(string_split(path, '/')[-1], '.')) LIKE '%.shp'
GROUP BY folder

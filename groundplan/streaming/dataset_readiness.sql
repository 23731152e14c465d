WITH landings AS (
    SELECT regexp_extract(path, '^(.*)/', 1, 's') AS folder, min(modified_at) AS landed_at
    FROM raw_files
    WHERE regexp_matches(path, '(^|/)(GebaeudeBauwerk|Flurstueck)\.(?i:shp|shx|dbf|prj)$')
    GROUP BY folder, lower(path)
)
SELECT folder, count(*)::INTEGER AS n_present, min(landed_at) AS first_at,
       if(count(*) = 8, max(landed_at), NULL) AS ready_at
FROM landings
GROUP BY folder

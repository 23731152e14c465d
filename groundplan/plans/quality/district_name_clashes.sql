WITH named AS (
    SELECT day, dataset, gemarkung, lower(nfc_normalize(trim(gemarkung, ' '))) AS name_key,
           count(*) OVER (PARTITION BY day, gemarkung) AS uses
    FROM parcel_features
    WHERE trim(gemarkung, ' ') <> ''
)
SELECT day, name_key, count(DISTINCT gemarkung) AS n_spellings, count(DISTINCT dataset) AS n_datasets,
       count(*) AS n_rows, first(gemarkung ORDER BY uses DESC, gemarkung) AS usual_spelling
FROM named
GROUP BY day, name_key
HAVING n_spellings > 1 OR n_datasets > 1

WITH kept AS (
    SELECT building_identifier, day,
           struct_pack(geometry, building_area, num_floors, on_parcel, type, building_date) AS state
    FROM prepared_records
    WHERE building_identifier IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY day, building_identifier
        ORDER BY parcel_identifier DESC, geometry DESC, building_area DESC, num_floors DESC, on_parcel DESC,
                 parcel_area DESC, location_text DESC, cadastral_identifier DESC, district DESC, municipal DESC,
                 building_date DESC, type DESC
    ) = 1
), flagged AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY building_identifier ORDER BY day) AS changed
    FROM kept
), numbered AS (
    SELECT *, (sum(changed::INTEGER) OVER (PARTITION BY building_identifier ORDER BY day))::INTEGER AS version
    FROM flagged
), versions AS (
    SELECT building_identifier, version, min(day) AS valid_from, max(day) AS last_seen, state
    FROM numbered
    GROUP BY building_identifier, version, state
)
SELECT * EXCLUDE (state), lead(valid_from) OVER (PARTITION BY building_identifier ORDER BY version) AS valid_to, state.*
FROM versions

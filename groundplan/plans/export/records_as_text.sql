SELECT * REPLACE (ST_AsText(ST_GeomFromWKB(geometry)) AS geometry) FROM prepared_records

SELECT municipal, type, count(*) AS n_buildings, count(DISTINCT parcel) AS n_parcels,
       sum(area) AS footprint_area, sum(area * num_floors) AS floor_area
FROM stored_buildings
LEFT JOIN (SELECT identifier AS parcel, municipal FROM stored_parcels) ON parcel = on_parcel || 'FL'
GROUP BY municipal, type

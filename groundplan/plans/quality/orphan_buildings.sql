SELECT identifier, on_parcel, type, area, synced_at,
       if(on_parcel IS NULL, 'names_no_parcel', 'parcel_not_stored') AS reason
FROM stored_buildings b
WHERE NOT EXISTS (SELECT 1 FROM stored_parcels p WHERE p.identifier = b.on_parcel || 'FL')

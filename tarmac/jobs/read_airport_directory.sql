-- The airport dictionary with its declared types, unchanged.
SELECT airport_id, iata_code, name, municipality, iso_country, iso_region, latitude_deg,
       longitude_deg, type
FROM airport_directory

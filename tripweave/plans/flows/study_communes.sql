SELECT DISTINCT depcom AS commune_id FROM raw_zones WHERE reg = 11

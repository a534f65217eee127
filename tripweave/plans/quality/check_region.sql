SELECT code_iris AS iris_id, depcom AS commune_id, dep AS departement_id, reg AS region_id
FROM raw_zones
WHERE reg IN (11, 32) AND reg <> 11

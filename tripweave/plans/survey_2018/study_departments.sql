SELECT DISTINCT dep FROM raw_zones WHERE reg = 11

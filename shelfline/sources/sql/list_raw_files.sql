SELECT * FROM raw_objects

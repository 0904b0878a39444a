SELECT * FROM ods_manga WHERE load_date = (SELECT max(load_date) FROM ods_manga)

SELECT * FROM ods_manga

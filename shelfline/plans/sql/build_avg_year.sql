SELECT * FROM mart_avg_year

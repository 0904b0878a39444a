SELECT 'summary' AS mart, * FROM mart_summary
UNION ALL BY NAME
SELECT 'daily_counts' AS mart, * FROM mart_daily_counts
UNION ALL BY NAME
SELECT 'avg_year' AS mart, * FROM mart_avg_year

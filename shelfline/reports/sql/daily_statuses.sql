-- Unicode lowers a word's last capital sigma to its final form, which lower() alone does not.
SELECT manga_id, load_date,
    nullif(lower(regexp_replace(trim(status, ' '), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '') AS status
FROM daily_rows

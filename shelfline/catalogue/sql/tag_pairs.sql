WITH counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM current_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT manga_id) FROM current_tags) / (a.n * b.n) AS lift
FROM counted AS a
JOIN counted AS b ON a.manga_id = b.manga_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n

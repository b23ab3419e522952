SELECT release_id, r.title_id, released_at,
       count(*) FILTER (reviewed_at < released_at) AS reviews_10d_before,
       count(*) FILTER (reviewed_at >= released_at) AS reviews_10d_after,
       avg(rating) FILTER (reviewed_at < released_at) AS avg_rating_10d_before,
       avg(rating) FILTER (reviewed_at >= released_at) AS avg_rating_10d_after,
       avg_rating_10d_after - avg_rating_10d_before AS avg_rating_delta
FROM raw_releases r
LEFT JOIN raw_reviews v
    ON v.title_id = r.title_id AND rating BETWEEN 1 AND 5
    AND reviewed_at >= released_at - INTERVAL 10 DAY AND reviewed_at < released_at + INTERVAL 10 DAY
GROUP BY 1, 2, 3

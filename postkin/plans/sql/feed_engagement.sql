SELECT shown_at::DATE AS view_date, slot, count(*) AS n_views, count(DISTINCT viewer_id) AS n_viewers,
       count(*) FILTER (liked) AS n_liked, n_liked / n_views AS like_rate
FROM labelled_views
GROUP BY view_date, slot

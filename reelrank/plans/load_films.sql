-- The catalogue with the release year read from the release date.
SELECT item_id, title, release_date, video_release_date, url, genre_flags,
       CASE WHEN length(release_date) >= 4 AND regexp_matches(right(release_date, 4), '^[0-9]{4}$')
            THEN CAST(right(release_date, 4) AS INTEGER) END AS release_year
FROM films

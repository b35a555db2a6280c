-- Every rating delivery with its film title (null when the film is unknown).
SELECT r.user_id, r.item_id, r.rating, r.ts, f.title
FROM film_ratings r LEFT JOIN films f ON f.item_id = r.item_id

-- Row counts of the members, films and rating-delivery tables.
SELECT (SELECT count(*) FROM members) AS n_members,
       (SELECT count(*) FROM films) AS n_films,
       (SELECT count(*) FROM film_ratings) AS n_ratings

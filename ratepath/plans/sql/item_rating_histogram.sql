-- Per item, counts of rating values 1 to 10 and of all other values.
SELECT item_id,
       [count(*) FILTER (WHERE rating = 1), count(*) FILTER (WHERE rating = 2), count(*) FILTER (WHERE rating = 3), count(*) FILTER (WHERE rating = 4), count(*) FILTER (WHERE rating = 5), count(*) FILTER (WHERE rating = 6), count(*) FILTER (WHERE rating = 7), count(*) FILTER (WHERE rating = 8), count(*) FILTER (WHERE rating = 9), count(*) FILTER (WHERE rating = 10)] AS counts,
       count(*) FILTER (WHERE rating < 1 OR rating > 10) AS n_out_of_range
FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
GROUP BY item_id

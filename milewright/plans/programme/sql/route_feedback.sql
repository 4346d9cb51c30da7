-- uses: current_with_extras
SELECT upper(departure) AS departure, upper(arrival) AS arrival, count(*) AS transactions, count(rating) AS ratings,
    count(*) FILTER (rating <= 2) AS low_ratings, avg(rating) AS mean_rating
FROM current_with_extras
WHERE departure IS NOT NULL AND arrival IS NOT NULL
GROUP BY 1, 2

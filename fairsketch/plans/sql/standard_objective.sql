WITH {{assigned}}
SELECT avg(sq_dist) AS delta FROM assigned

WITH {{items}}
SELECT CAST(sum(freq) AS BIGINT) AS n_items, CAST(count(*) AS BIGINT) AS n_distinct, max(item) AS largest_item FROM freqs

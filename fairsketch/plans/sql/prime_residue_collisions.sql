WITH {{items}}, r AS (
    SELECT ((item % 8191) + 8191) % 8191 AS residue, item, freq FROM freqs
)
SELECT residue,
       CAST(count(*) AS BIGINT) AS n_items,
       CAST(sum(freq) AS BIGINT) AS total_freq,
       arg_min(item, (-freq, item)) AS top_item,
       max(freq) / sum(freq) AS top_share
FROM r GROUP BY residue HAVING count(*) >= 2

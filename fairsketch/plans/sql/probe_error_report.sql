WITH {{items}}, {{probe}}
SELECT e.probe_id, e.item, coalesce(f.freq, 0) AS freq, e.cm_estimate, e.cs_estimate,
       CASE WHEN coalesce(f.freq, 0) > 0 THEN abs(e.cm_estimate - f.freq) / f.freq END AS cm_rel_error,
       CASE WHEN coalesce(f.freq, 0) > 0 THEN abs(e.cs_estimate - f.freq) / f.freq END AS cs_rel_error
FROM probe_est e LEFT JOIN freqs f ON f.item = e.item

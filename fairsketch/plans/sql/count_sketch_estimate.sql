WITH {{items}}, {{probe}}
SELECT probe_id, item, cs_estimate AS estimate FROM probe_est

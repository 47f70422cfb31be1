WITH {{items}}, {{probe}}
SELECT probe_id, item, cm_estimate AS estimate FROM probe_est

-- The handler figures of `own` against those of `peers`.
own.claims_per_handler / nullif(peers.claims_per_handler, 0) AS throughput_index,
own.sla_compliance / nullif(peers.sla_compliance, 0) AS service_index,
(1 - own.reopen_rate - own.complaint_rate)
    / nullif(round(1 - peers.reopen_rate - peers.complaint_rate, 14), 0) AS quality_index,
own.average_severity / nullif(peers.average_severity, 0) AS complexity_index,
0.25 * least(coalesce(throughput_index, 0), 1.5) + 0.35 * least(coalesce(service_index, 0), 1.5)
    + 0.25 * least(coalesce(quality_index, 0), 1.5) + 0.15
        * least(coalesce(complexity_index, 0), 1.5)
    AS balanced_score

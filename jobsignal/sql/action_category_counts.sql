SELECT action_category, count(*) AS action_count, count(*) / (SELECT count(*) FROM coh_actions)::DOUBLE AS share
FROM coh_actions GROUP BY action_category

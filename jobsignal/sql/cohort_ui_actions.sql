SELECT * FROM coh_actions

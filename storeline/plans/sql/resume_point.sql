-- The newest checkpoint folder's line with the greatest finished date.
SELECT folder, run_id, finished_sim_date::DATE AS finished_sim_date, start_sim_date::DATE AS start_sim_date, date_simulated
FROM run_manifest WHERE folder = (SELECT max(folder) FROM run_manifest)
ORDER BY finished_sim_date DESC, run_id DESC LIMIT 1

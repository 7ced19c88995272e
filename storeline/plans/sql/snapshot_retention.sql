-- Checkpoint folders ranked newest first; the five newest are kept.
WITH f AS (
  SELECT folder, max(actual_date) AS latest, count(DISTINCT run_id) AS runs,
         max(finished_sim_date::DATE) AS latest_finish
  FROM run_manifest GROUP BY folder
), r AS (SELECT *, dense_rank() OVER (ORDER BY latest DESC, folder DESC)::INT AS rank FROM f)
SELECT folder, rank, rank <= 5 AS keep, runs, latest_finish FROM r

-- The training log after each model's newest finished training has replaced its facts.
WITH newest AS (
    SELECT DISTINCT ON (model_id)
        *, model_name || '_' || replace(model_version, '.', '_') AS model_id
    FROM training_runs
    ORDER BY trained_at DESC, model_run_id DESC, model_name DESC
)
SELECT * FROM training_facts ANTI JOIN newest USING (model_id)
UNION ALL
SELECT
    model_run_id, model_name, model_version, model_id, model_type,
    ifnull(lifecycle, ''), ifnull(model_interval, 'day'),
    ifnull(to_json(label_columns)::VARCHAR, '[]'),
    ifnull(json_merge_patch('{}', to_json(parameters))::VARCHAR, '{}'),
    ifnull(iteration_count, 0), training_info, trained_at
FROM newest LEFT JOIN training_history_summary USING (model_run_id, model_id)

-- The training log's JSON histories as rows. A value is read from its JSON text, so a quoted
-- number is no number.
WITH steps AS (
    SELECT *, TRY_CAST(parameters AS JSON) AS settings,
           unnest(json_extract(TRY_CAST(training_info AS JSON), '$[*]')) AS step
    FROM training_facts
)
SELECT
    model_run_id, model_id, trained_at,
    TRY_CAST(regexp_extract(settings -> 'max_iterations', '^-?\d+$') AS BIGINT) AS max_iterations,
    TRY_CAST(regexp_extract(step -> 'iteration', '^-?\d+$') AS BIGINT) AS iteration,
    TRY_CAST((step -> 'loss')::VARCHAR AS DOUBLE) AS loss,
    TRY_CAST((step -> 'eval_loss')::VARCHAR AS DOUBLE) AS eval_loss,
    TRY_CAST((step -> 'learning_rate')::VARCHAR AS DOUBLE) AS learning_rate,
    TRY_CAST(regexp_extract(step -> 'duration_ms', '^-?\d+$') AS BIGINT) AS duration_ms
FROM steps
WHERE json_type(step) = 'OBJECT'

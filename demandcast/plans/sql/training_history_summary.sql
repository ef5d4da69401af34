-- One row per training, with its final and its best loss and its history as JSON.
SELECT
    model_run_id, model_id, count(*) AS iteration_count,
    last(loss ORDER BY iteration) AS final_loss,
    last(eval_loss ORDER BY iteration) AS final_eval_loss,
    min(eval_loss) AS best_eval_loss,
    first(iteration ORDER BY eval_loss, iteration) FILTER (eval_loss IS NOT NULL) AS best_iteration,
    sum(steps.duration_ms)::BIGINT AS duration_ms,
    to_json(list(
        struct_pack(iteration, loss, eval_loss, learning_rate, steps.duration_ms) ORDER BY iteration
    ))::VARCHAR AS training_info
FROM training_iterations AS steps
GROUP BY model_run_id, model_id

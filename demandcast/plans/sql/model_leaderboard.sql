-- Each model's newest facts, ranked by error among the models with the same labels.
WITH trained AS (
    SELECT DISTINCT ON (model_id) model_id, lifecycle, label_columns, trained_at
    FROM training_facts
    ORDER BY trained_at DESC, lifecycle DESC, label_columns DESC
),
validated AS (
    SELECT DISTINCT ON (model_id)
        model_id, evaluated_at,
        TRY_CAST((TRY_CAST(metrics AS JSON) -> 'mean_absolute_error')::VARCHAR AS DOUBLE)
            AS mean_absolute_error,
        TRY_CAST((TRY_CAST(metrics AS JSON) -> 'r2_score')::VARCHAR AS DOUBLE) AS r2_score
    FROM validation_facts
    ORDER BY evaluated_at DESC, metrics DESC NULLS LAST
)
SELECT *, if(mean_absolute_error IS NULL, NULL, rank() OVER by_error) AS error_rank
FROM trained LEFT JOIN validated USING (model_id)
WINDOW by_error AS (PARTITION BY label_columns ORDER BY mean_absolute_error NULLS LAST)

-- Each scoring model's identity, with the metrics of its newest run as JSON.
WITH newest AS (
    SELECT DISTINCT ON (model_id)
        model_id,
        to_json(struct_pack(mean_absolute_error, mean_squared_error, mean_squared_log_error,
                            median_absolute_error, r2_score, explained_variance))::TEXT AS metrics
    FROM prediction_run_metrics
    ORDER BY predicted_at DESC, model_run_id DESC
)
SELECT max(model_name) AS model_name, max(model_version) AS model_version, model_id,
       max(model_type) AS model_type, metrics
FROM newest JOIN agency_predictions USING (model_id)
GROUP BY model_id, metrics

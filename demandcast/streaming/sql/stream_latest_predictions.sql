-- The serving table once every scoring run has been delivered.
SELECT * FROM newest_predictions

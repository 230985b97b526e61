-- Refreshing step by step must end where a full build does.
-- needs: rolling_metrics
SELECT * FROM rolling_metrics

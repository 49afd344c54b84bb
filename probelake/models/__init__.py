"""Models fitted on measurements: forecasts, effects, clusters, change points, log templates."""

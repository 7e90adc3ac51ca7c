"""Statistical models trained on warehouse data: lead scores, response curves and forecasts."""

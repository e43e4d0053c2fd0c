"""Statistical models of delays and cancellations, fitted with MLlib on pre-aggregated flights."""

"""Daily shop demand: model features, baselines and seven-day tree model forecasts."""

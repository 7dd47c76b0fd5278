"""Leading economic indicators of product demand, and forecasts that use them as regressors."""

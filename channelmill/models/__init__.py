"""Models fitted on traffic data: channel classification, purchase propensity, forecasts, lift."""

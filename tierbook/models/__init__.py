"""Models that train on prior years and return predictions for a target year alongside the actuals."""

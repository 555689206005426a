"""streaming of riskmart."""

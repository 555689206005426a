"""operators of riskmart."""

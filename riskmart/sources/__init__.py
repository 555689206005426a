"""sources of riskmart."""

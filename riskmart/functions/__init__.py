"""functions of riskmart."""

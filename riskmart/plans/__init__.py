"""plans of riskmart."""

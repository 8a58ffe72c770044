"""Analytic stages: RFM, costs, lifetime value, profit map, targeting, recommendations."""

"""Recommendations: interaction weights, collaborative and content scorers,
profit-aware re-ranking and the hybrid router."""

"""Analytics for fraud review and planning: transfer graphs, data sketches and lightweight ML models."""

"""Query plans for the panel and related analyses, composed from the operators. Plans do not publish output."""

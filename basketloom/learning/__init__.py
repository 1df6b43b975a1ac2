"""Machine learning models trained on baskets to complement or refine association rules."""

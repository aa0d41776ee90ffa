"""Trained models paired with their features, and the stores used to save and load them."""

"""Projections, fitted models and similarity searches on top of the land model."""

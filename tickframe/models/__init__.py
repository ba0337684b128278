"""Forecasters and headline classifiers. Fitted models are tables that can be saved and joined."""

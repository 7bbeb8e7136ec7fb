"""Reusable DataFrame operators: windows, quantiles, histograms and profiles."""

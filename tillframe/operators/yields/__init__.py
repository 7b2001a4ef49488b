"""Crop-yield analytics: profiling, prediction, sensitivity analysis and profit optimisation."""

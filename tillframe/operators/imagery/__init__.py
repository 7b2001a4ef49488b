"""Multispectral imagery stored as one row per pixel: band statistics, NDVI and vegetation."""

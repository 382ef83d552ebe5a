"""Geospatial analysis of healthcare access and site selection for new facilities."""

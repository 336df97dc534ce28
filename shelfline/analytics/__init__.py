"""Analyses beyond the daily reports: availability over time, demand, inventory, suppliers, data quality."""

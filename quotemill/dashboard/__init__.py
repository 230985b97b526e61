"""Datasets for the dashboard's charts, rankings and KPIs."""

"""Tables and views for the staging, intermediate and mart layers."""

"""Multi-step warehouse pipelines: the build and the daily refresh."""

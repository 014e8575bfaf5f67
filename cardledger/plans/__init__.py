"""End-to-end layers: batch run, speed-layer run and the serving view."""

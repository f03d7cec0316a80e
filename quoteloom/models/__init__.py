"""Fitted models: factors, segments, forecasts, anomalies and regimes."""

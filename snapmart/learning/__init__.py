"""Machine learning on historical market data: peers, factors, segments, forecasts and anomalies."""

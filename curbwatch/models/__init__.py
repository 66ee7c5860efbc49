"""Models trained on historical data: fares, durations, cancellations, fraud, demand and locations.

Supervised models are trained on past data only, persisted, and reloaded to score later rows.
"""

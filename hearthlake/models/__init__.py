"""Forecasting and prediction models. Each trains only on data available before a cutoff date and
returns the actual outcome alongside each later prediction, so accuracy can be evaluated from the output.
"""

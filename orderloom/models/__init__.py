"""Predictive models, each with a backtest on the most recent order history."""

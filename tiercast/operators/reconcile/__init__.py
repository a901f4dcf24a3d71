"""Reconciliation: adjust base forecasts so that every parent equals the sum of its children.

All methods start from :func:`tiercast.operators.reconcile.tree.build_forecast_tree` and add
``y_rec``. None of them builds a summing matrix.
"""

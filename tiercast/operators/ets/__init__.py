"""Exponential smoothing (ETS): select, fit, update, forecast and simulate one model per series.

Each model is stored as a row: ``last_ds``, the codes ``error_type`` (A, M), ``trend_type``
(N, A, Ad) and ``season_type`` (N, A, M), the weights ``alpha``, ``beta``, ``gamma`` and ``phi``,
the states ``level_state``, ``trend_state`` and ``season_states`` after ``last_ds``, and the
one-step error variance ``sigma2``. Columns that a model doesn't use are null.
"""

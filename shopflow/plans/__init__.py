"""Queries over the warehouse tables: each is a function of (spark, base_dir, **params).

``base_dir`` is the folder holding one Parquet table per name. Parameters
have defaults so that every query can run as is; the defaults are in
``shopflow.plans.defaults``.
"""

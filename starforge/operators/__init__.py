"""Reusable operators over DataFrames: quality checks, profiles, dimensional helpers,
label-text parsing, graph and spatial searches."""

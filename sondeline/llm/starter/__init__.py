"""Synthetic training data for bootstrapping the supervised operators without hand-labelled data.

Each module generates a DataFrame in its trainer's input schema, so real labels can extend or
replace it. All names, addresses and credentials are fictitious.
"""

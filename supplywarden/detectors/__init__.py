"""Unsupervised anomaly detectors that fit one model per dataset in parallel.

Training rows have a ``dataset``, a ``features`` array and an id that is unique within the dataset.
A higher ``anomaly_score`` always means a more anomalous row.
"""

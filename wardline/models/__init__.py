"""Prediction, forecasting, segmentation and anomaly detection models trained on Spark.

All results are reproducible: seeds are fixed, and scores are rounded coarsely enough to absorb
differences caused by floating-point summation order.
"""

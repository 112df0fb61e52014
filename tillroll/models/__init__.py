"""Spark-trained models, hosted model adapters and an image codec adapter."""

"""Fitted preprocessing, model training, the model store and scoring (pyspark.ml)."""

"""Machine learning models trained on the source feeds.

Feature engineering and training run on Spark. A trained model is saved as a small Parquet table
under ``<output_dir>/model`` and applied as a column expression. Pass that directory as
``model_dir`` to score without retraining.
"""

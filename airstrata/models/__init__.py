"""Models trained on the silver layer. Spark aggregates sufficient statistics and runs inference."""

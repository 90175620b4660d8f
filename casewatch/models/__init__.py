"""Statistical models. Spark aggregates the cases into sufficient statistics, and models are fitted on those counts."""

"""Model frames, distributed regressors, metrics and model selection."""

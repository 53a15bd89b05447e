"""Rating prediction models: training, tuning, persistence and inference."""

"""The jobs' logical plans: models, declared checks, refresh and publication."""

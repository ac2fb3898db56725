"""Whole stages: extraction, labelling, profiling, features, modelling,
evaluation and recommendation, chained into a resumable run."""

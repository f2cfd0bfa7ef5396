"""Model fitting on Spark ML: pipelines, tree ensembles, boosting, calibration and unsupervised models."""

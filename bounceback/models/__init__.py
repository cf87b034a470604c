"""Fitting, validating, saving and explaining the readmission classifiers."""

"""Delay models: labelled examples, fitted feature codes and means, regression,
tree ensembles and tuning, all on Spark MLlib."""

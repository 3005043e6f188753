"""Composed jobs. Every job takes ``(spark, data_dir)``, reads the tables of the
data folder and returns a DataFrame; nothing is collected unless the job fits a
model or must decide something once per run."""

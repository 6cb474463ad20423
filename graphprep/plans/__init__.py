"""Complete jobs over a dataset folder, each a function of (spark, dataset_dir)."""

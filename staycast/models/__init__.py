"""Length-of-stay models: input preparation, two random forest variants, hyperparameter search and serving."""

"""Jobs that fit a model or estimate an effect. Features, training and scoring all run on Spark."""
